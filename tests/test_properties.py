"""Randomised checks of operators and parsers against direct Python versions of their rules."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyframe.operators.grouped import latest_per_key, top_by_group
from tallyframe.sources.campaign import strict_duration_lines
from tallyframe.sources.numeric import classify_numeric_lines

KEYS = st.sampled_from(["a", "b", "c", None])
PRICES = st.one_of(st.none(), st.sampled_from([-2.0, 0.0, 1.5, 1.5, 7.25, 100.0]))
COUNTRIES = st.sampled_from(["Peru", "Chile", " Chile", "chile", "Togo"])


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(KEYS, COUNTRIES, PRICES), min_size=1, max_size=40))
def test_top_by_group_matches_python(spark, rows):
    df = spark.createDataFrame(rows, "product string, country string, price double")
    got = {r["product"]: (r["country"], r["price"]) for r in top_by_group(df, ["product"], "price", "country").collect()}
    expected = {}
    for product in {r[0] for r in rows}:
        priced = [(c, p) for k, c, p in rows if k == product and p is not None]
        if not priced:
            expected[product] = (None, None)
        else:
            best = max(p for _, p in priced)
            expected[product] = (min((c for c, p in priced if p == best), key=lambda c: c.encode()), best)
    assert got == expected


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(KEYS, st.integers(0, 5), st.integers(1, 30)), min_size=1, max_size=40))
def test_latest_per_key_matches_python(spark, raw):
    # a record id determines its row, as repeated deliveries of one record are copies
    rows = [(k, t, rid, f"v{rid}") for k, t, rid in raw]
    by_id = {}
    for row in rows:
        by_id.setdefault(row[2], row)
    rows = [by_id[r[2]] for r in rows]
    df = spark.createDataFrame(rows, "k string, t int, record_id int, payload string")
    got = {r["k"]: (r["t"], r["record_id"], r["payload"]) for r in latest_per_key(df, ["k"], ["t", "record_id"]).collect()}
    expected = {}
    for k, t, rid, payload in rows:
        if k not in expected or (t, rid) > expected[k][:2]:
            expected[k] = (t, rid, payload)
    assert got == expected


NUMBER = re.compile(r"^([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity)$")
FIELD_TEXT = st.sampled_from(["1", "-2.5", "3e2", "NaN", "Infinity", "-Infinity", "x", "", " 4", "1.", "+7", "2E-1"])


def numeric_status(line):
    if line == "":
        return "blank"
    fields = re.sub(",+$", "", line)
    fields = fields.split(",") if fields else []
    if not fields:
        return "no_fields"
    if any(f == "" for f in fields):
        return "empty_field"
    if any(not NUMBER.match(f) for f in fields):
        return "not_a_number"
    return "good"


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(FIELD_TEXT, max_size=6).map(",".join), min_size=1, max_size=30))
def test_numeric_line_status_matches_rules(spark, lines):
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    got = {r["line_no"]: (r["status"], r["values"]) for r in classify_numeric_lines(df).collect()}
    for i, line in enumerate(lines):
        status, values = got[i]
        assert status == numeric_status(line), line
        if status == "good":
            expected = [float(f) for f in re.sub(",+$", "", line).split(",")]
            assert len(values) == len(expected)
            assert all((math.isnan(a) and math.isnan(b)) or a == b for a, b in zip(values, expected))


CAMPAIGN_FIELD = st.sampled_from(["id", "7", "-1", "129.0", "", "'may'", "MAY", "99999999999", "x"])


def strict_reason(line):
    parts = line.split(",")
    if line == "":
        return "blank"
    if parts[0] == "id":
        return "header"
    if len(parts) < 5:
        return "short"
    d = parts[4]
    if not re.fullmatch(r"-?[0-9]+", d) or not -(2**31) <= int(d) < 2**31:
        return "bad_duration"
    return None


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(CAMPAIGN_FIELD, max_size=7).map(",".join), min_size=1, max_size=30))
def test_strict_campaign_reasons_match_rules(spark, lines):
    df = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    got = {r["line_no"]: (r["reason"], r["month"], r["duration"]) for r in strict_duration_lines(df).collect()}
    for i, line in enumerate(lines):
        reason, month, duration = got[i]
        assert reason == strict_reason(line), line
        if reason is None:
            assert month == line.split(",")[2] and duration == int(line.split(",")[4])


REPORT_PIECE = st.sampled_from(["Chile", "Korea, Republic of", "Trail - Ready Stove", "Lamp", "", " ", "x - y"])
PRICE_TEXT = st.sampled_from(["17.5", "-3.0", "NaN", "Infinity", "1.2345678E7", "abc", "", "2e-3"])
PRICE_NUMBER = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$")


def parse_report_line(line):
    if "\t" not in line:
        return (False, None, None, None, None)
    key, price = line.rsplit("\t", 1)
    if key.endswith(","):
        body, sep, layout = key[:-1], ", ", "comma"
    else:
        body, sep, layout = key, " - ", "dash"
    if sep not in body:
        return (False, None, None, None, None)
    country, product = body.split(sep, 1)
    value = float(price) if PRICE_NUMBER.match(price) else None
    return (True, layout, country, product, value)


@st.composite
def report_lines(draw):
    layout = draw(st.sampled_from(["comma", "dash", "none"]))
    a, b, p = draw(REPORT_PIECE), draw(REPORT_PIECE), draw(PRICE_TEXT)
    if layout == "comma":
        return f"{a}, {b},\t{p}"
    if layout == "dash":
        return f"{a} - {b}\t{p}"
    return draw(st.sampled_from([f"{a}{b}", f"{a}\t{b}\t{p}", f"{a},\t{p}"]))


CALL_TEXT = st.sampled_from(["'mobile'", " 'Cellular' ", "MAY", "'may'", "''", "'", "x y"])
CALL_INT = st.sampled_from(["1", "-1", "999", "129.0", "", "3000000000", "0"])


@st.composite
def call_lines(draw):
    call_id = draw(st.sampled_from(["10", "11", "12", "id", "9223372036854775808", "x"]))
    fields = [call_id, draw(CALL_TEXT), draw(CALL_TEXT), draw(CALL_TEXT), draw(CALL_INT), draw(CALL_INT), draw(CALL_INT),
              draw(CALL_INT), draw(CALL_TEXT), draw(CALL_TEXT), draw(st.sampled_from(["0", "1", "2", ""]))]
    cut = draw(st.sampled_from([11, 11, 11, 10, 12]))
    return ",".join((fields + ["extra"])[:cut])


def python_call(line):
    p = line.split(",")
    if len(p) != 11 or p[0] == "id":
        return None

    def integer(t, bits):
        return int(t) if re.fullmatch(r"-?[0-9]+", t) and -(2 ** (bits - 1)) <= int(t) < 2 ** (bits - 1) else None

    def text(t):
        t = t.strip(" ")
        if len(t) >= 2 and t[0] == "'" and t[-1] == "'":
            t = t[1:-1]
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in t)

    nums = [integer(p[0], 64), integer(p[4], 32), integer(p[5], 32), integer(p[6], 32), integer(p[7], 32)]
    sub = int(p[10]) if p[10] in ("0", "1") else None
    if any(n is None for n in nums) or sub is None:
        return None
    return (nums[0], text(p[1]), text(p[2]), text(p[3]), nums[1], nums[2], nums[3], nums[4], text(p[8]), text(p[9]), sub)


@settings(max_examples=10, deadline=None)
@given(st.lists(call_lines(), min_size=1, max_size=30))
def test_call_parse_matches_rules(spark, lines):
    from tallyframe.sources.campaign import parse_calls

    df = spark.createDataFrame([("e", i, line) for i, line in enumerate(lines)], "file_name string, line_no long, line string")
    got = {tuple(r) for r in parse_calls(df).collect()}
    expected = {}
    for line in lines:
        call = python_call(line)
        if call is not None and call[0] not in expected:
            expected[call[0]] = call
    assert got == set(expected.values())


LANDING_TEXT = st.sampled_from(["Chile", " Chile", "Korea, Republic of", 'Say "hi"', "Drift Dome, 2 Person", "", "Q1 2012"])
LANDING_MONEY = st.sampled_from(["100.50", "-3", "1,234.00", "12O.50", "n/a", "", "7.125", "0.1"])
LANDING_QTY = st.sampled_from(["10", "2.5", "0", "bad", "NaN", "", "-1"])
MONEY = re.compile(r"^-?[0-9]+(\.[0-9]{1,2})?$")
DECIMAL = re.compile(r"^-?[0-9]+(\.[0-9]+)?$")


@st.composite
def landed_lines(draw):
    import csv
    import io

    fields = [draw(LANDING_TEXT) for _ in range(8)] + [draw(LANDING_MONEY), draw(LANDING_QTY), draw(LANDING_QTY)]
    width = draw(st.sampled_from([11, 11, 11, 10, 12]))
    fields = (fields + ["extra"])[:width]
    buf = io.StringIO()
    csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
    line = buf.getvalue()
    return draw(st.sampled_from(["", "\ufeff"])) + line + draw(st.sampled_from(["", "\r"])), fields


@settings(max_examples=10, deadline=None)
@given(st.lists(landed_lines(), min_size=1, max_size=25))
def test_landed_line_classification_matches_rules(spark, drawn):
    import datetime

    from tallyframe.sources.landing import classify_lines

    t0 = datetime.datetime(2013, 1, 1)
    df = spark.createDataFrame([("f", i, line, t0) for i, (line, _) in enumerate(drawn)], "file_name string, line_no long, line string, arrived_at timestamp")
    got = {r["line_no"]: r for r in classify_lines(df).collect()}
    for i, (line, fields) in enumerate(drawn):
        r = got[i]
        clean = line.removeprefix("\ufeff").removesuffix("\r")
        if clean == "":
            assert r["reason"] == "blank"
            continue
        if len(fields) != 11:
            assert r["reason"] == "field_count" and r["country"] is None, line
            continue
        assert [r[c] for c in ("country", "product", "year")] == [fields[0], fields[5], fields[6]]
        revenue_ok, quantity_ok = bool(MONEY.match(fields[8])), bool(DECIMAL.match(fields[9]))
        assert (r["revenue"] is not None) == revenue_ok and (r["quantity"] is not None) == quantity_ok, line
        assert (r["gross_margin"] is not None) == bool(DECIMAL.match(fields[10]))
        assert r["reason"] == (None if revenue_ok and quantity_ok else "bad_number"), line
