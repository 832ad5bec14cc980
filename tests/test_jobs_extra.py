"""Approximate jobs within their stated error, table writers, strict modes."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.functions.parsing import project_fields
from tallyframe.plans import current_sales, numeric, words
from tallyframe.plans.landing_table import merge_landing_into_sales
from tallyframe.plans.merged_table import create_merged_table, merge_into_table
from tallyframe.sources.landing import loaded_with_arrival
from tallyframe.sources.tables import read_table

from helpers import rows


def rank_ok(values, q, picked, tol=0.01):
    s = np.sort(np.asarray(values))
    n = len(s)
    target = math.ceil(q * n)
    lo, hi = np.searchsorted(s, picked, "left") + 1, np.searchsorted(s, picked, "right")
    return picked in set(s.tolist()) and lo - tol * n <= target <= hi + tol * n


def test_approx_revenue_quantiles(spark, sf001):
    cur = current_sales.current_sales(current_sales.retail_sales(spark, sf001)).where("revenue is not null")
    pdf = cur.select("retailer_country", F.col("revenue").cast("double").alias("r")).toPandas()
    for r in current_sales.approx_revenue_quantiles_by_country_job(spark, sf001).collect():
        group = pdf.loc[pdf.retailer_country.isna()] if r["retailer_country"] is None else pdf.loc[pdf.retailer_country == r["retailer_country"]]
        assert rank_ok(group["r"].round(2), r["q"], round(float(r["revenue"]), 2))


def test_approx_distinct_counts(spark, sf001):
    exact = {r["retailer_country"]: r["products"] for r in current_sales.distinct_products_per_country(current_sales.retail_sales(spark, sf001)).collect()}
    for r in current_sales.approx_distinct_products_per_country_job(spark, sf001).collect():
        assert abs(r["products_estimate"] - exact[r["retailer_country"]]) <= 0.05 * exact[r["retailer_country"]]
    true = words.word_frequencies_job(spark, sf001).count()
    est = words.approx_distinct_words_job(spark, sf001).first()["distinct_estimate"]
    assert abs(est - true) <= 0.02 * true


def test_heavy_hitter_words_on_narratives(spark, sf001):
    freqs = words.word_frequencies_job(spark, sf001).toPandas()
    total = freqs["word_count"].sum()
    got = {r["word"]: r["estimated_count"] for r in words.approx_heavy_hitter_words_job(spark, sf001).collect()}
    true = dict(zip(freqs["word"], freqs["word_count"]))
    assert {w for w, c in true.items() if c >= 0.001 * total} <= set(got)
    assert all(true[w] >= 0.0005 * total and abs(c - true[w]) <= 0.0005 * total for w, c in got.items())


def test_export_replaces_only_present_partitions(spark, sf001, tmp_path):
    cur = current_sales.current_sales(current_sales.retail_sales(spark, sf001))
    path = str(tmp_path / "export")
    first = current_sales.export_sales_by_year_country(cur, path)
    assert rows(first) == rows(current_sales.export_summary(cur))
    chile = cur.where(F.col("retailer_country") == "Chile").limit(3)
    current_sales.export_sales_by_year_country(chile, path)
    back = current_sales.read_exported_sales(spark, path)
    assert back.where(F.col("retailer_country") != "Chile").count() == cur.where(F.col("retailer_country") != "Chile").count()
    assert back.where(F.col("retailer_country").isNull()).count() == cur.where(F.col("retailer_country").isNull()).count()
    touched = {r["year"] for r in chile.select("year").distinct().collect()}
    chile_rows = back.where((F.col("retailer_country") == "Chile") & F.col("year").isin(*touched)).count()
    assert chile_rows == 3


def test_export_tells_empty_from_missing_text(spark, sf001, tmp_path):
    cur = current_sales.current_sales(current_sales.retail_sales(spark, sf001)).limit(12)
    odd = F.element_at(F.array(F.lit(None), F.lit(""), F.lit("null"), F.lit("a/b=c "), F.lit("A/B=C ")), F.col("record_id").cast("int") % 5 + 1)
    cur = spark.createDataFrame(cur.withColumns({"year": odd, "retailer_country": odd}).collect(), cur.schema)
    summary = current_sales.export_sales_by_year_country(cur, str(tmp_path / "export"))
    assert rows(current_sales.read_exported_sales(spark, str(tmp_path / "export"))) == rows(cur)
    assert rows(summary) == rows(current_sales.export_summary(cur))


def test_merge_into_table_is_idempotent(spark, sf001, tmp_path):
    cur = current_sales.current_sales(current_sales.retail_sales(spark, sf001))
    raw = read_table(spark, sf001, "sales_landing")
    path = str(tmp_path / "sales")
    create_merged_table(cur, path)
    files = sorted(r[0] for r in raw.select("file_name").distinct().collect())
    merge_into_table(spark, path, raw.where(raw.file_name.isin(files[:6])))
    once = rows(merge_into_table(spark, path, raw))
    assert once == rows(merge_landing_into_sales(cur, loaded_with_arrival(raw)))
    assert rows(merge_into_table(spark, path, raw)) == once


def test_project_fields_and_float_seeds(spark, sf001):
    lines = spark.createDataFrame([("1,'may',x,7",), ("2",)], "line string")
    got = project_fields(lines, {"id": (1, "int"), "month": (2, "string"), "n": (4, "int")}).collect()
    assert (got[0]["id"], got[0]["month"], got[0]["n"]) == (1, "'may'", 7) and got[1]["month"] is None
    built = spark.createDataFrame(
        [("m", 1, "1.5,-4,3000000000"), ("m", 2, "2.5,-1,4000000000")], "file_name string, line_no long, line string"
    )
    for precision in ("float", "double"):
        seeded = {r["column_index"]: (r["min_value"], r["max_value"]) for r in numeric.column_min_max(built, precision=precision, legacy_seeds=True).collect()}
        assert seeded[2] == (-4.0, 0.0)
        assert seeded[3][0] == (float(np.float32(2147483647.0)) if precision == "float" else 2147483647.0)
        assert seeded[1] == (1.5, 2.5)


def test_quality_profile_of_odd_tables(spark):
    sales = spark.createDataFrame([(1, None), (2, None)], "record_id long, product string").selectExpr(
        "record_id", "product", "double('nan') revenue", "timestamp_seconds(1352005200 + 3600 * (record_id - 1)) loaded_at")
    names = ["record_id", "product", "revenue", "loaded_at"]
    assert {tuple(r) for r in current_sales.sales_quality_profile(sales.limit(0)).collect()} == {(n, 0, 0, 0, 0) for n in names}
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")  # both instants read 01:00: clocks go back between them
    try:
        found = {tuple(r) for r in current_sales.sales_quality_profile(sales).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found == {("record_id", 2, 0, 0, 2), ("product", 2, 2, 0, 0), ("revenue", 2, 0, 2, 1), ("loaded_at", 2, 0, 0, 2)}


def test_quality_profile_counts_each_column_by_itself(spark):
    sales = spark.createDataFrame([("a", 0.0, 1), ("a", -0.0, 2), (None, float("nan"), 3)], "name string, amount double, id long")
    found = current_sales.sales_quality_profile(sales)
    assert {tuple(r) for r in found.collect()} == {("name", 3, 1, 0, 1), ("amount", 3, 0, 1, 2), ("id", 3, 0, 0, 3)}
    # No row is multiplied into one per column, so no task holds the values of all columns.
    assert "Generate" not in found._jdf.queryExecution().optimizedPlan().toString()
