"""Plan shape and the laws that tie the jobs together."""

import re

from pyspark.sql import functions as F

from tallyframe.plans import current_sales, landed_sales, numeric, words
from tallyframe.sources.landing import load_sales_landing
from tallyframe.sources.tables import read_table

from helpers import rows


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_aggregations_stay_in_the_jvm(spark, sf001):
    for df in (
        landed_sales.revenue_by_country_job(spark, sf001),
        landed_sales.priciest_market_per_product_job(spark, sf001),
        numeric.column_min_max_double_job(spark, sf001),
        words.word_frequencies_job(spark, sf001),
        current_sales.revenue_by_country_quarter_job(spark, sf001),
    ):
        text = plan(df)
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
        assert "partial_" in text  # aggregation before the shuffle


def test_scan_reads_only_needed_columns_and_pushes_filters(spark, sf001):
    sales = read_table(spark, sf001, "retail_sales").where(F.col("retailer_country") == "Chile").select("revenue")
    text = plan(sales)
    assert "PushedFilters: [IsNotNull(retailer_country), EqualTo(retailer_country,Chile)]" in text
    assert "ReadSchema: struct<retailer_country:string,revenue:decimal(18,2)>" in text
    text = plan(numeric.column_min_max_double_job(spark, sf001))
    assert "ReadSchema: struct<line:string>" in text


def test_top_k_limits_rows_before_the_shuffle(spark, sf001):
    text = plan(current_sales.top_products_by_country_job(spark, sf001))
    assert "WindowGroupLimit" in text


def test_year_totals_add_up_to_country_totals(spark, sf001):
    loaded = landed_sales.landed(spark, sf001)
    by_year = landed_sales.revenue_by_country_year(loaded).groupBy("country").agg(F.sum("total_revenue").alias("t"))
    assert rows(by_year) == rows(landed_sales.revenue_by_country(loaded))


def test_product_prices_weighted_by_quantity_give_country_price(spark, sf001):
    loaded = landed_sales.landed(spark, sf001)
    both = F.col("revenue").isNotNull() & F.col("quantity").isNotNull()
    qty = loaded.groupBy("country", "product").agg(F.sum(F.when(both, F.col("quantity"))).alias("q"))
    pairs = landed_sales.avg_price_by_country_product(loaded).join(qty, ["country", "product"])
    weighted = pairs.groupBy("country").agg(
        F.try_divide(F.sum(F.col("avg_price") * F.col("q")), F.sum(F.when(F.col("avg_price").isNotNull(), F.col("q")))).alias("p")
    )
    got = {r["country"]: r["p"] for r in weighted.collect()}
    for r in landed_sales.avg_price_by_country(loaded).collect():
        if r["avg_price"] is None:
            assert got[r["country"]] is None
        else:
            assert abs(got[r["country"]] - r["avg_price"]) <= 1e-9 * max(1.0, abs(r["avg_price"]))


def test_no_price_beats_the_priciest_market(spark, sf001):
    loaded = landed_sales.landed(spark, sf001)
    best = landed_sales.priciest_market_per_product(loaded).withColumnRenamed("avg_price", "best").withColumnRenamed("country", "bc")
    prices = landed_sales.avg_price_by_country_product(loaded).join(best, "product")
    assert prices.where(F.col("avg_price") > F.col("best")).count() == 0
    assert best.count() == prices.select("product").distinct().count()


def test_word_counts_add_up_to_token_count(spark, sf001):
    reports = words.incident_reports(spark, sf001)
    total = words.token_rows(reports).count()
    assert words.word_frequencies(reports).agg(F.sum("word_count")).first()[0] == total


def test_results_do_not_depend_on_partitioning(spark, sf001):
    raw = read_table(spark, sf001, "sales_landing")

    base = rows(landed_sales.priciest_market_per_product(load_sales_landing(raw)))
    for n in (1, 3, 17):
        assert rows(landed_sales.priciest_market_per_product(load_sales_landing(raw.repartition(n)))) == base
    sales = read_table(spark, sf001, "retail_sales")
    med = rows(current_sales.median_unit_price_by_product(current_sales.current_sales(sales)))
    assert rows(current_sales.median_unit_price_by_product(current_sales.current_sales(sales.repartition(5)))) == med


def test_landed_sales_jobs_shuffle_no_raw_line(spark, sf001, capsys):
    for job in (landed_sales.revenue_by_country_job, landed_sales.priciest_market_per_product_job):
        job(spark, sf001).explain("formatted")
        plan = capsys.readouterr().out
        shuffled = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
        assert shuffled and not any(re.search(r"\b(line|clean|_fields)#", columns) for columns in shuffled)


def test_a_bad_latest_delivery_withdraws_a_line(spark):
    line = "DE,Web,Shop,Line,Type,Tent,2013,Q1 2013,{},1,0.5"  # made-up deliveries
    rows_ = [("f", 1, line.format("10.00"), 1), ("f", 1, "cut", 2), ("f", 2, line.format("3.00"), 1), ("f", 2, line.format("4.00"), 2), ("f", 3, line.format("bad"), 1)]
    raw = spark.createDataFrame(rows_, "file_name string, line_no long, line string, at long").selectExpr("file_name", "line_no", "line", "timestamp_seconds(at) arrived_at")
    loaded = load_sales_landing(raw, ["country", "revenue"])
    assert [(r.country, float(r.total_revenue)) for r in landed_sales.revenue_by_country(loaded).collect()] == [("DE", 4.0)]
