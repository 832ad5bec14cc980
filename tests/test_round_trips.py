"""Round trips: CSV fields through the splitter, and the price report through its reader."""

import csv
import io

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyframe.functions.parsing import split_csv
from tallyframe.operators.grouped import top_by_group
from tallyframe.plans.landed_sales import avg_price_by_country_product, avg_price_report_lines, landed, priciest_market_per_product
from tallyframe.sinks.reports import write_report
from tallyframe.sources.text_files import read_avg_prices

FIELD = st.text(alphabet=st.sampled_from(list('ab ,"xé\t')), max_size=8)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(FIELD, min_size=1, max_size=6), min_size=1, max_size=25))
def test_csv_fields_round_trip(spark, table):
    lines = []
    for fields in table:
        buf = io.StringIO()
        csv.writer(buf, quoting=csv.QUOTE_MINIMAL, lineterminator="").writerow(fields)
        lines.append((buf.getvalue(), fields))
    df = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(lines)], "i int, line string")
    got = {r["i"]: r["f"] for r in df.select("i", split_csv(F.col("line")).alias("f")).collect()}
    for i, (text, fields) in enumerate(lines):
        expected = fields if fields != [""] else [""]
        assert got[i] == expected, text


def test_price_report_round_trip(spark, sf001, tmp_path):
    # The layout splits the key at its first ", ", so a country holding ", " cannot come back whole.
    loaded = landed(spark, sf001).where(~F.col("country").contains(", "))
    prices = avg_price_by_country_product(loaded)
    path = str(tmp_path / "avg_prices")
    write_report(avg_price_report_lines(prices), path)
    back = read_avg_prices(spark, path)
    assert back.count() == prices.count()
    direct = {r["product"]: r for r in priciest_market_per_product(loaded).collect()}
    again = {r["product"]: r for r in top_by_group(back, ["product"], "avg_price", "country").collect()}
    assert set(direct) == set(again)
    for product, r in direct.items():
        if r["avg_price"] is None:
            assert again[product]["avg_price"] is None
        else:
            assert np.float32(again[product]["avg_price"]) == np.float32(r["avg_price"])
