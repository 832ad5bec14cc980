"""Word jobs against plain-Python answers on built incident rows."""

import math
import random
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import combinations

import regex

from tallyframe.functions.words import normalize_word_value
from tallyframe.plans import words
from tallyframe.plans.words import (
    _set_parts,
    near_duplicate_reports,
    normalized_word_frequencies,
    report_words,
    tfidf_keywords_per_report,
    top_words_by_operator,
    word_bigrams,
    word_document_frequency,
    word_frequencies,
)
from tallyframe.session import store

TOKEN = re.compile("[^ \t\n\r\f]+")


def norm(t):
    w = regex.sub(r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", "", unicodedata.normalize("NFKC", t).lower())
    return w or None


BASE = "the pilot reported engine failure shortly after takeoff near the river"
ROWS = [
    (1, "Aero", "The pilot, THE pilot\u000bx\tand\r\nthe ﬁre"),
    (2, "Aero", "Ｆｕｌｌ width and the Fire!"),
    (2, "Aero", "Ｆｕｌｌ width and the Fire!"),  # a repeated row of report 2
    (3, "Kite", None),
    (4, "Kite", BASE),
    (5, "Kite", BASE + " today"),
    (6, None, BASE + " again"),
    (7, "Kite", "a b c d"),
    (8, "Kite", "... ,,, !!"),
]


def reports(spark):
    return spark.createDataFrame(ROWS, "report_id long, operator string, summary string")


def test_normalisation_rules():
    assert normalize_word_value("THE,") == "the"
    assert normalize_word_value("ﬁre") == "fire"
    assert normalize_word_value("Ｆｕｌｌ") == "full"
    assert normalize_word_value("...") is None
    assert normalize_word_value("x\u000bx") == "x\u000bx"


def test_token_and_word_counts(spark):
    df = reports(spark)
    toks = Counter(t for _, _, s in ROWS if s for t in TOKEN.findall(s))
    assert {r["word"]: r["word_count"] for r in word_frequencies(df).collect()} == dict(toks)
    words = Counter()
    for t, c in toks.items():
        if norm(t):
            words[norm(t)] += c
    assert {r["word"]: r["word_count"] for r in normalized_word_frequencies(df).collect()} == dict(words)
    pairs = Counter(p for _, _, s in ROWS if s for p in zip(TOKEN.findall(s), TOKEN.findall(s)[1:]))
    assert {(r["first"], r["second"]): r["pair_count"] for r in word_bigrams(df).collect()} == dict(pairs)


def unique_docs():
    seen = {}
    for rid, op, s in ROWS:
        seen.setdefault(rid, (op, s))
    return seen


def test_document_frequency_and_top_words(spark):
    df = reports(spark)
    docs = {rid: [norm(t) for t in TOKEN.findall(s) if norm(t)] for rid, (_, s) in unique_docs().items() if s}
    dfreq = Counter(w for ws in docs.values() for w in set(ws))
    assert {r["word"]: r["reports"] for r in word_document_frequency(df).collect()} == dict(dfreq)
    per_op = {}
    for rid, (op, s) in unique_docs().items():
        if op and s:
            per_op.setdefault(op, Counter()).update(docs[rid])
    expected = {}
    for op, counter in per_op.items():
        ranked = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10]
        for i, (w, c) in enumerate(ranked, 1):
            expected[(op, i)] = (w, c)
    got = {(r["operator"], r["rank"]): (r["word"], r["occurrences"]) for r in top_words_by_operator(df).collect()}
    assert got == expected


def test_tfidf(spark):
    df = reports(spark)
    docs = {rid: [norm(t) for t in TOKEN.findall(s) if norm(t)] for rid, (_, s) in unique_docs().items() if s}
    docs = {k: v for k, v in docs.items() if v}
    n = len(docs)
    dfreq = Counter(w for ws in docs.values() for w in set(ws))
    expected = {}
    for rid, ws in docs.items():
        c = Counter(ws)
        scored = sorted(((cnt / len(ws) * math.log(n / dfreq[w]), w) for w, cnt in c.items()), key=lambda x: (-x[0], x[1].encode()))
        for i, (sc, w) in enumerate(scored[:5], 1):
            expected[(rid, i)] = (w, round(sc, 9))
    got = {(r["report_id"], r["rank"]): (r["word"], round(r["score"], 9)) for r in tfidf_keywords_per_report(df).collect()}
    assert got == expected


def test_words_of_a_report_are_counted_without_another_shuffle(spark):
    """With copies, a missing text, one without words and a missing id."""
    texts = [(1, "The the engine"), (1, "The the engine"), (2, None), (3, " -- \t"), (None, "Engine")]
    found = report_words(spark.createDataFrame(texts, "report_id long, summary string"))
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "engine", 1, 3), (1, "the", 2, 3), (None, "engine", 1, 1)]


def test_only_rows_of_rare_words_are_shuffled_to_find_their_number(spark, monkeypatch):
    monkeypatch.setattr(words, "COMMON_WORDS", 4)
    rows = [(i, w) for i in range(20) for w in ("the", "engine", f"w{i // 2}")]
    found = words.with_document_frequency(spark.createDataFrame(rows, "report_id long, word string"))
    assert sorted(map(tuple, found.select("report_id", "word", "df").collect())) == sorted((i, w, 2 if w[0] == "w" else 20) for i, w in rows)
    assert "BroadcastHashJoin" in found._jdf.queryExecution().executedPlan().toString()


def test_near_duplicates_match_all_pairs(spark):
    df = reports(spark)
    sets = {rid: {norm(t) for t in TOKEN.findall(s) if norm(t)} for rid, (_, s) in unique_docs().items() if s}
    sets = {k: v for k, v in sets.items() if len(v) >= 5}
    expected = {}
    for a, b in combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.9:
            expected[(a, b)] = round(j, 12)
    got = {(r["report_id_a"], r["report_id_b"]): round(r["jaccard"], 12) for r in near_duplicate_reports(df).collect()}
    assert got == expected and (4, 5) in got


def test_reports_of_common_words_are_hardly_compared(spark):
    """Every word stands in half of the reports, yet few pairs are compared, and the similar ones are among them."""
    draw = random.Random(3)
    sets = [draw.sample(range(80), 40) for _ in range(600)]
    sets += [[*s[1:], 90 + i % 5] for i, s in enumerate(sets[:50])]
    texts = [(i, " ".join(f"w{w}" for w in s)) for i, s in enumerate(sets)]
    unique = spark.createDataFrame([(i, t.split()) for i, t in texts], "set_id long, words array<string>")
    sharing = defaultdict(set)
    for r in _set_parts(unique, 0.9).collect():
        sharing[r.level, r.part].add(r.set_id)
    compared = {pair for ids in sharing.values() for pair in combinations(sorted(ids), 2)}
    similar = {(a, b) for a, b in combinations(range(len(sets)), 2) if len({*sets[a]} & {*sets[b]}) >= 0.9 * len({*sets[a]} | {*sets[b]})}
    assert similar <= compared and len(similar) >= 50 and len(compared) < 0.01 * len(sets) ** 2 / 2
    found = near_duplicate_reports(spark.createDataFrame(texts, "report_id long, summary string")).collect()
    assert {(r.report_id_a, r.report_id_b) for r in found} == similar and len(found) == len(similar)


def test_only_texts_that_may_be_similar_are_brought_together(spark, monkeypatch):
    """Reports that share parts of their word sets by chance are told apart without their words."""
    draw, stored = random.Random(4), {}
    texts = [" ".join(f"w{w}" for w in draw.sample(range(30), 12)) for _ in range(800)]
    texts += [f"{' '.join(f'x{i}y{j}' for j in range(20))}{end}" for i in range(5) for end in ("", " more", " more")]
    monkeypatch.setattr(words, "store", lambda df, name: stored.setdefault(name, store(df, name)))
    found = near_duplicate_reports(spark.createDataFrame(list(enumerate(texts)), "report_id long, summary string")).collect()
    sets = [{*t.split()} for t in texts]
    similar = {(a, b) for a, b in combinations(range(len(sets)), 2) if len(sets[a] & sets[b]) >= 0.9 * len(sets[a] | sets[b])}
    assert {(r.report_id_a, r.report_id_b) for r in found} == similar and len(found) == len(similar) >= 15
    assert stored["shared_parts"].select("set_id").distinct().count() >= 80
    assert 10 <= stored["compared_sets"].count() <= 40


def test_normalised_word_jobs_on_stored_reports(spark, sf001):
    from tallyframe.plans.words import incident_reports

    reports = incident_reports(spark, sf001)
    stored = reports.select("report_id", "operator", "summary").toPandas()
    first = stored.drop_duplicates("report_id")
    all_words = Counter()
    for s in stored["summary"].dropna():
        all_words.update(w for w in (norm(t) for t in TOKEN.findall(s)) if w)
    assert {r["word"]: r["word_count"] for r in normalized_word_frequencies(reports).collect()} == dict(all_words)

    docs = {}
    for rid, s in zip(first["report_id"], first["summary"]):
        if s is not None:
            ws = [w for w in (norm(t) for t in TOKEN.findall(s)) if w]
            if ws:
                docs[rid] = ws
    dfreq = Counter(w for ws in docs.values() for w in set(ws))
    assert {r["word"]: r["reports"] for r in word_document_frequency(reports).collect()} == dict(dfreq)

    n = len(docs)
    got = {(r["report_id"], r["rank"]): (r["word"], r["score"]) for r in tfidf_keywords_per_report(reports).collect()}
    count = 0
    for rid, ws in docs.items():
        c = Counter(ws)
        scored = sorted(((k / len(ws) * math.log(n / dfreq[w]), w) for w, k in c.items()), key=lambda x: (-x[0], x[1].encode()))
        for i, (sc, w) in enumerate(scored[:5], 1):
            gw, gs = got[(rid, i)]
            assert abs(gs - sc) <= 1e-9 * max(1.0, abs(sc))
            assert gw == w or abs(gs - sc) <= 1e-12
            count += 1
    assert count == len(got)


def test_top_words_by_operator_on_stored_reports(spark, sf001):
    from tallyframe.plans.words import incident_reports

    reports = incident_reports(spark, sf001)
    pdf = reports.select("report_id", "operator", "summary").toPandas().drop_duplicates("report_id")
    per = {}
    for op, s in zip(pdf["operator"], pdf["summary"]):
        if op is not None and s is not None:
            per.setdefault(op, Counter()).update(w for w in (norm(t) for t in TOKEN.findall(s)) if w)
    expected = {}
    for op, counter in per.items():
        for i, (w, n) in enumerate(sorted(counter.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:10], 1):
            expected[(op, i)] = (w, n)
    got = {(r["operator"], r["rank"]): (r["word"], r["occurrences"]) for r in top_words_by_operator(reports).collect()}
    assert got == expected


def test_near_duplicates_on_stored_reports(spark, sf001):
    from tallyframe.plans.words import incident_reports

    reports = incident_reports(spark, sf001)
    pdf = reports.select("report_id", "summary").toPandas().drop_duplicates("report_id")
    sets = {}
    for rid, s in zip(pdf["report_id"], pdf["summary"]):
        if s is not None:
            words = {w for w in (norm(t) for t in TOKEN.findall(s)) if w}
            if len(words) >= 5:
                sets[rid] = words
    expected = {}
    for a, b in combinations(sorted(sets), 2):
        small, large = sorted((len(sets[a]), len(sets[b])))
        if small < 0.9 * large:
            continue
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= 0.9:
            expected[(a, b)] = round(j, 12)
    got = {(r["report_id_a"], r["report_id_b"]): round(r["jaccard"], 12) for r in near_duplicate_reports(reports).collect()}
    assert got == expected
