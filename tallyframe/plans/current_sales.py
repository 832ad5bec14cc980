"""The loaded sales table: versions, quality and analyses of current sales.

``retail_sales`` holds one row per delivered record version: exact
redelivered copies repeat a ``record_id``; a restatement is a new
``record_id`` with a later ``loaded_at`` for the same sales key
``(retailer_country, order_method_type, retailer_type, product, quarter)``.

:func:`current_sales` keeps the latest version per sales key and is the
input of most analyses here. Text keys compare as exact bytes and a NULL
key value forms its own group, as Spark's ``groupBy`` does. Money is summed
as an exact decimal (``decimal(28,2)``).
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.parsing import FOUR_DIGIT_YEAR_PATTERN, QUARTER_PATTERN
from tallyframe.operators.grouped import latest_per_key, ratio_of_sums
from tallyframe.operators.order_stats import exact_median, interpolated_quantiles
from tallyframe.operators.ranks import number_rows
from tallyframe.session import freeze
from tallyframe.sources.tables import RETAIL_SALES_COLUMNS, SALES_KEY, read_table


def retail_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_sales").select(*RETAIL_SALES_COLUMNS)


# Versions ------------------------------------------------------------------


def current_sales(sales: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The current version of every sales record.

    One row per sales key: the record with the latest ``loaded_at``, ties to
    the larger ``record_id``. A single aggregation (partial, shuffle, final);
    redelivered copies collapse inside it.

    ``(loaded_at, record_id)`` alone decides the winner (copies of a record
    are identical), so ``columns`` may name just the columns a caller needs:
    the scan then reads, and the shuffle moves, only those plus the key.
    """
    wanted = set(RETAIL_SALES_COLUMNS if columns is None else columns) | set(SALES_KEY) | {"loaded_at", "record_id"}
    keep = [c for c in RETAIL_SALES_COLUMNS if c in wanted]
    return latest_per_key(sales.select(*keep), SALES_KEY, ["loaded_at", "record_id"]).select(*keep)


def distinct_records(sales: DataFrame) -> DataFrame:
    """One row per ``record_id`` (copies of a record are identical)."""
    return sales.dropDuplicates(["record_id"])


def sales_duplicate_report(sales: DataFrame) -> DataFrame:
    """Records delivered more than once, with their number of copies."""
    return (
        sales.groupBy("record_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.max("source_file").alias("source_file"), F.max("loaded_at").alias("loaded_at"))
        .where(F.col("copies") > 1)
    )


def sales_restatements(sales: DataFrame) -> DataFrame:
    """Sales keys with two or more versions and how revenue moved.

    Copies of a record do not change a distinct count, a minimum or a
    maximum, so no separate de-duplication pass is needed.
    """
    version = F.struct("loaded_at", "record_id", "revenue")
    out = sales.groupBy(*SALES_KEY).agg(
        F.count_distinct("record_id").alias("versions"),
        F.min(version).alias("_first"),
        F.max(version).alias("_latest"),
    )
    return out.where(F.col("versions") >= 2).select(
        *SALES_KEY,
        "versions",
        F.col("_first.revenue").alias("first_revenue"),
        F.col("_latest.revenue").alias("latest_revenue"),
        (F.col("_latest.revenue") - F.col("_first.revenue")).alias("revenue_change"),
    )


def late_sales_loads(sales: DataFrame, days: int = 90) -> DataFrame:
    """Records loaded more than ``days`` days after their quarter closed.

    A quarter closes at 00:00 UTC on the first day of the next quarter. The
    arithmetic uses epoch microseconds, so the session time zone is irrelevant.
    """
    q = F.regexp_extract("quarter", QUARTER_PATTERN, 1)
    y = F.regexp_extract("quarter", QUARTER_PATTERN, 2)
    start = F.make_date(y.cast("int"), (q.cast("int") - 1) * 3 + 1, F.lit(1))
    close_day = F.unix_date(F.add_months(start, 3))
    micros_late = F.unix_micros("loaded_at") - close_day.cast("long") * F.lit(86_400_000_000)
    days_late = F.floor(micros_late / F.lit(86_400_000_000)).cast("int")
    records = distinct_records(sales.select("record_id", "quarter", "loaded_at"))
    return (
        records.where(F.col("quarter").rlike(QUARTER_PATTERN))
        .select("record_id", "quarter", "loaded_at", days_late.alias("days_late"))
        .where(F.col("days_late") > days)
    )


def catalog_conformance(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Records whose product is missing, unknown, or filed under another line or type.

    The catalog is a small reference table; Spark broadcasts it when its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    records = distinct_records(sales.select("record_id", "product", "product_line", "product_type"))
    cat = catalog.select(
        F.col("product").alias("_cat_product"),
        F.col("product_line").alias("catalog_line"),
        F.col("product_type").alias("catalog_type"),
    )
    joined = records.join(cat, records["product"] == cat["_cat_product"], "left")
    issue = (
        F.when(F.col("product").isNull(), F.lit("missing_product"))
        .when(F.col("_cat_product").isNull(), F.lit("unknown_product"))
        .when(F.col("product_line").isNull() | (F.col("product_line") != F.col("catalog_line")), F.lit("line_mismatch"))
        .when(F.col("product_type").isNull() | (F.col("product_type") != F.col("catalog_type")), F.lit("type_mismatch"))
    )
    return joined.select(
        "record_id", "product", "product_line", "product_type", "catalog_line", "catalog_type", issue.alias("issue")
    ).where(F.col("issue").isNotNull())


def sales_quality_profile(sales: DataFrame) -> DataFrame:
    """Rows, NULLs, NaNs and distinct values of every column.

    Each column is read and counted by itself, first per distinct value, so that a task holds the values of one column
    only. NaN counts as one value; ``-0.0`` and ``0.0`` are one value; timestamps are told apart as instants. An empty
    table gives a row of zeros for each column.
    """
    doubles = {f.name for f in sales.schema.fields if f.dataType.typeName() in ("double", "float")}

    def profile(column: str) -> DataFrame:
        per_value = sales.groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        total = lambda n: F.coalesce(F.sum(n), F.lit(0)).cast("long")
        return per_value.agg(
            total("n").alias("rows"),
            total(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"),
            total(F.when(F.isnan("value"), F.col("n")) if column in doubles else F.lit(0)).alias("nans"),
            F.count("value").alias("distinct_values"),
        ).select(F.lit(column).alias("column_name"), "*")

    return functools.reduce(DataFrame.unionAll, map(profile, sales.columns))


def export_summary(current: DataFrame) -> DataFrame:
    """Rows and exact revenue per (year, retailer_country) partition."""
    return current.groupBy("year", "retailer_country").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("revenue").alias("total_revenue")
    )


def _partition_name(value: str) -> Column:
    """A partition value that tells an empty text from a missing one, which Spark would store together."""
    return F.coalesce(F.concat(F.lit("is "), value), F.lit("null"))


EXPORT_PARTITIONS = {"year_part": "year", "country_part": "retailer_country"}


def export_sales_by_year_country(current: DataFrame, path: str) -> DataFrame:
    """Write ``current`` partitioned by year and country, replacing only the partitions present.

    Uses Spark's dynamic partition overwrite: partitions absent from the
    input stay untouched. The rows are range-partitioned on (year, country,
    record id): small partitions share a writer task, while a hot country
    spreads over several tasks instead of becoming one giant writer. Returns
    the summary of what was written, read back from the written table
    (:func:`read_exported_sales`).
    """
    rows = current.withColumns({part: _partition_name(column) for part, column in EXPORT_PARTITIONS.items()})
    (
        rows.repartitionByRange(*EXPORT_PARTITIONS, "record_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*EXPORT_PARTITIONS)
        .parquet(path)
    )
    present = rows.select(*EXPORT_PARTITIONS).distinct()
    written = current.sparkSession.read.schema(rows.schema).parquet(path)
    return export_summary(written.join(present, [*EXPORT_PARTITIONS], "left_semi"))


def read_exported_sales(spark: SparkSession, path: str) -> DataFrame:
    """The exported rows with all their values as they were."""
    columns = {"record_id": "long", "revenue": "decimal(18,2)", "quantity": "double", "gross_margin": "double", "loaded_at": "timestamp"}
    schema = ", ".join(f"{c} {columns.get(c, 'string')}" for c in [*RETAIL_SALES_COLUMNS, *EXPORT_PARTITIONS])
    return spark.read.schema(schema).parquet(path).select(*RETAIL_SALES_COLUMNS)


# Prices ----------------------------------------------------------------------


def _priced(current: DataFrame) -> DataFrame:
    return current.where(
        F.col("revenue").isNotNull() & F.col("quantity").isNotNull() & ~F.isnan("quantity")
    )


def country_product_prices(current: DataFrame) -> DataFrame:
    """Weighted average price per (country, product) with both known; NULL prices dropped."""
    pairs = _priced(current).where(F.col("retailer_country").isNotNull() & F.col("product").isNotNull())
    return (
        pairs.groupBy("product", "retailer_country")
        .agg(ratio_of_sums(F.col("revenue"), F.col("quantity")).alias("avg_price"))
        .where(F.col("avg_price").isNotNull())
    )


def country_price_rank_by_product(current: DataFrame) -> DataFrame:
    """Dense rank of countries by average price within each product (1 = dearest)."""
    prices = country_product_prices(current)
    w = Window.partitionBy("product").orderBy(F.col("avg_price").desc())
    return prices.withColumn("price_rank", F.dense_rank().over(w).cast("int"))


def price_spread_by_product(current: DataFrame) -> DataFrame:
    """Cheapest and dearest country price per product and their ratio."""
    prices = country_product_prices(current)
    return prices.groupBy("product").agg(
        F.count(F.lit(1)).alias("countries"),
        F.min("avg_price").alias("min_price"),
        F.max("avg_price").alias("max_price"),
    ).withColumn(
        "spread_ratio", F.when(F.col("min_price") > 0, F.col("max_price") / F.col("min_price"))
    )


def country_price_index(current: DataFrame) -> DataFrame:
    """What a country paid relative to the all-country average price of the same goods."""
    rows = _priced(current).where(F.col("retailer_country").isNotNull() & F.col("product").isNotNull())
    pair = rows.groupBy("retailer_country", "product").agg(
        F.sum("revenue").alias("rev"), F.sum("quantity").alias("qty")
    )
    global_price = (
        pair.groupBy("product")
        .agg(F.try_divide(F.sum("rev").cast("double"), F.sum("qty")).alias("global_price"))
        .where(F.col("global_price").isNotNull())
    )
    weighted = pair.join(global_price, "product")
    return weighted.groupBy("retailer_country").agg(
        F.try_divide(F.sum("rev").cast("double"), F.sum(F.col("global_price") * F.col("qty"))).alias("price_index")
    )


def unit_prices(current: DataFrame) -> DataFrame:
    """Per-record unit price ``revenue / quantity`` where it is defined."""
    usable = _priced(current).where(F.col("product").isNotNull() & (F.col("quantity") != 0))
    return usable.select("record_id", "product", (F.col("revenue").cast("double") / F.col("quantity")).alias("unit_price"))


def median_unit_price_by_product(current: DataFrame) -> DataFrame:
    """Exact median unit price per product (skew-safe: a hot product spreads over tasks)."""
    return exact_median(freeze(unit_prices(current)), ["product"], "unit_price", "median_unit_price", "records").select(
        "product", "records", "median_unit_price"
    )


def unit_price_outliers(current: DataFrame, k: float = 1.5) -> DataFrame:
    """Records whose unit price lies outside ``[Q1 - k*IQR, Q3 + k*IQR]`` of their product."""
    prices = freeze(unit_prices(current))  # the sales are read once for all passes over the prices
    fences = interpolated_quantiles(prices, ["product"], "unit_price", {"q1": 0.25, "q3": 0.75}).select(
        F.col("product").alias("_p"),
        (F.col("q1") - k * (F.col("q3") - F.col("q1"))).alias("lower"),
        (F.col("q3") + k * (F.col("q3") - F.col("q1"))).alias("upper"),
    )
    joined = prices.join(fences, prices["product"] == fences["_p"])
    return joined.where((F.col("unit_price") < F.col("lower")) | (F.col("unit_price") > F.col("upper"))).select(
        "record_id", "product", "unit_price", "lower", "upper"
    )


# Revenue analyses --------------------------------------------------------------


def _with_revenue(current: DataFrame) -> DataFrame:
    return current.where(F.col("revenue").isNotNull())


def revenue_by_market_region(current: DataFrame, markets: DataFrame) -> DataFrame:
    """Revenue per market region; countries without a market row form the NULL region."""
    rows = _with_revenue(current).select("retailer_country", "revenue")
    per_country = rows.groupBy("retailer_country").agg(F.sum("revenue").alias("rev"))
    m = markets.select(F.col("country").alias("_country"), "market_region")
    joined = per_country.join(m, per_country["retailer_country"] == m["_country"], "left")
    return joined.groupBy("market_region").agg(
        F.sum("rev").cast("decimal(28,2)").alias("total_revenue"),
        F.count("retailer_country").alias("countries"),
    )


def distinct_products_per_country(current: DataFrame) -> DataFrame:
    """Exact number of distinct products per country."""
    return (
        current.where(F.col("product").isNotNull())
        .groupBy("retailer_country")
        .agg(F.count_distinct("product").alias("products"))
    )


def approx_distinct_products_per_country(sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct products per country (copies do not matter)."""
    return (
        sales.where(F.col("product").isNotNull())
        .groupBy("retailer_country")
        .agg(F.approx_count_distinct("product", rsd).alias("products_estimate"))
    )


REVENUE_QUANTILES = (0.25, 0.5, 0.75, 0.9)


def approx_revenue_quantiles_by_country(current: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate revenue quantiles per country from a mergeable sketch (rank error ~ n/accuracy)."""
    qs = F.array(*[F.lit(q) for q in REVENUE_QUANTILES])
    per = (
        _with_revenue(current)
        .groupBy("retailer_country")
        .agg(F.percentile_approx("revenue", qs, accuracy).alias("_v"))
    )
    pairs = F.arrays_zip(qs.alias("q"), F.col("_v").alias("revenue"))
    return per.select("retailer_country", F.inline(pairs)).select(
        "retailer_country", F.col("q").cast("double"), F.col("revenue").cast("decimal(18,2)")
    )


def _quarter_parts(quarter: str = "quarter"):
    qn = F.regexp_extract(quarter, QUARTER_PATTERN, 1).cast("int")
    yr = F.regexp_extract(quarter, QUARTER_PATTERN, 2).cast("int")
    return yr, qn


def revenue_trend_by_country(current: DataFrame) -> DataFrame:
    """Least-squares line of quarterly revenue against time per country.

    Closed form: slope = cov(t, y) / var(t), intercept = mean(y) - slope *
    mean(t), from one aggregation over the per-quarter points.
    """
    rows = _with_revenue(current).where(
        F.col("retailer_country").isNotNull() & F.col("quarter").rlike(QUARTER_PATTERN)
    )
    yr, qn = _quarter_parts()
    points = rows.groupBy("retailer_country", "quarter").agg(F.sum("revenue").cast("double").alias("y")).withColumn(
        "t", (F.lit(4) * (yr - 2012) + qn - 1).cast("double")
    )
    agg = points.groupBy("retailer_country").agg(
        F.count(F.lit(1)).alias("quarters"),
        F.count_distinct("t").alias("_distinct_t"),
        F.avg("t").alias("mt"),
        F.avg("y").alias("my"),
        F.covar_pop("t", "y").alias("cov"),
        F.var_pop("t").alias("var"),
    )
    enough = F.col("_distinct_t") >= 2
    slope = F.when(enough, F.col("cov") / F.col("var"))
    return agg.select(
        "retailer_country",
        "quarters",
        slope.alias("slope"),
        F.when(enough, F.col("my") - slope * F.col("mt")).alias("intercept"),
    )


def revenue_by_product_line_year(current: DataFrame) -> DataFrame:
    return _with_revenue(current).groupBy("product_line", "year").agg(
        F.sum("revenue").alias("total_revenue"), F.count(F.lit(1)).alias("rows")
    )


def revenue_by_country_quarter(current: DataFrame) -> DataFrame:
    q = F.when(F.col("quantity").isNotNull() & ~F.isnan("quantity"), F.col("quantity"))
    return _with_revenue(current).groupBy("retailer_country", "quarter").agg(
        F.sum("revenue").alias("total_revenue"), F.coalesce(F.sum(q), F.lit(0.0)).alias("total_quantity")
    )


def gross_profit_by_country(current: DataFrame) -> DataFrame:
    rows = current.where(
        F.col("revenue").isNotNull() & F.col("gross_margin").isNotNull() & ~F.isnan("gross_margin")
    )
    out = rows.groupBy("retailer_country").agg(
        F.sum(F.col("revenue").cast("double") * F.col("gross_margin")).alias("gross_profit"),
        F.sum("revenue").alias("margin_revenue"),
    )
    return out.withColumn("margin_rate", F.try_divide(F.col("gross_profit"), F.col("margin_revenue").cast("double")))


def order_method_share_by_country(current: DataFrame) -> DataFrame:
    """Each order method's share of its country's revenue.

    The window runs over the small per-(country, method) aggregate, not over
    the sales rows.
    """
    pair = _with_revenue(current).groupBy("retailer_country", "order_method_type").agg(
        F.sum("revenue").alias("revenue")
    )
    w = Window.partitionBy("retailer_country")
    out = pair.withColumn("country_revenue", F.sum("revenue").over(w).cast("decimal(28,2)"))
    share = F.when(
        F.col("country_revenue") != 0, F.col("revenue").cast("double") / F.col("country_revenue").cast("double")
    )
    return out.withColumn("share", share)


def revenue_rollup_product_hierarchy(current: DataFrame) -> DataFrame:
    """Revenue subtotals at four levels of the product hierarchy (ROLLUP)."""
    keys = ["product_line", "product_type", "product"]
    out = _with_revenue(current).rollup(*keys).agg(
        F.sum("revenue").alias("total_revenue"), *[F.grouping(k).alias(f"_g_{k}") for k in keys]
    )
    level = sum((1 - F.col(f"_g_{k}")) for k in keys)
    return out.select(level.cast("int").alias("level"), *keys, "total_revenue")


def revenue_cube_method_retailer(current: DataFrame) -> DataFrame:
    """Revenue for every combination of order method and retailer type (CUBE)."""
    out = _with_revenue(current).cube("order_method_type", "retailer_type").agg(
        F.sum("revenue").alias("total_revenue"),
        F.count(F.lit(1)).alias("rows"),
        F.grouping("order_method_type").alias("_gm"),
        F.grouping("retailer_type").alias("_gr"),
    )
    return out.select(
        (F.col("_gm") == 0).alias("grouped_method"),
        (F.col("_gr") == 0).alias("grouped_retailer"),
        "order_method_type",
        "retailer_type",
        "total_revenue",
        "rows",
    )


def yoy_revenue_growth_by_country(current: DataFrame) -> DataFrame:
    """Revenue per country and year with the prior year's total and the growth rate."""
    yearly = (
        _with_revenue(current)
        .where(F.col("year").rlike(FOUR_DIGIT_YEAR_PATTERN))
        .groupBy("retailer_country", "year")
        .agg(F.sum("revenue").alias("total_revenue"))
    )
    prior = yearly.select(
        F.col("retailer_country").alias("_c"),
        (F.col("year").cast("int") + 1).alias("_y"),
        F.col("total_revenue").alias("prior_revenue"),
    )
    cond = yearly["retailer_country"].eqNullSafe(prior["_c"]) & (yearly["year"].cast("int") == prior["_y"])
    out = yearly.join(prior, cond, "left")
    growth = F.when(
        F.col("prior_revenue").isNotNull() & (F.col("prior_revenue") != 0),
        (F.col("total_revenue") - F.col("prior_revenue")).cast("double") / F.col("prior_revenue").cast("double"),
    )
    return out.select("retailer_country", "year", "total_revenue", "prior_revenue", growth.alias("growth"))


def top_products_by_country(current: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by revenue per country.

    ``row_number() <= k`` over a window lets Spark insert a group limit on
    both sides of the shuffle, so only k rows per country travel.
    """
    pair = (
        _with_revenue(current)
        .where(F.col("retailer_country").isNotNull() & F.col("product").isNotNull())
        .groupBy("retailer_country", "product")
        .agg(F.sum("revenue").alias("total_revenue"))
    )
    w = Window.partitionBy("retailer_country").orderBy(F.col("total_revenue").desc(), F.col("product").asc())
    return (
        pair.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("retailer_country", "rank", "product", "total_revenue")
    )


def running_revenue_by_country(current: DataFrame) -> DataFrame:
    """Quarterly revenue and its running total per country."""
    rows = _with_revenue(current).where(F.col("quarter").rlike(QUARTER_PATTERN))
    quarterly = rows.groupBy("retailer_country", "quarter").agg(F.sum("revenue").alias("quarter_revenue"))
    yr, qn = _quarter_parts()
    w = (
        Window.partitionBy("retailer_country")
        .orderBy(yr, qn)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return quarterly.withColumn("running_revenue", F.sum("quarter_revenue").over(w).cast("decimal(28,2)"))


def pareto_products(current: DataFrame, share: float = 0.8) -> DataFrame:
    """The smallest set of top products bringing ``share`` of total revenue.

    Products are numbered in revenue order with a distributed running total
    (no single-task global window); the cut keeps products up to and
    including the first whose cumulative share reaches ``share``.
    """
    per = (
        _with_revenue(current)
        .where(F.col("product").isNotNull())
        .groupBy("product")
        .agg(F.sum("revenue").alias("total_revenue"))
    )
    total = per.agg(F.sum("total_revenue").alias("t"))
    numbered = number_rows(per, [F.col("total_revenue").desc(), F.col("product").asc()], "rank", running="total_revenue")
    t = total.select("t").scalar()
    with_share = numbered.withColumn(
        "cumulative_share", F.col("running_total_revenue").cast("double") / t.cast("double")
    ).withColumn("_prev_share", (F.col("running_total_revenue") - F.col("total_revenue")).cast("double") / t.cast("double"))
    return with_share.where((t > 0) & (F.col("_prev_share") < share)).select(
        F.col("rank").cast("int"), "product", "total_revenue", "cumulative_share"
    )


# Jobs over a data folder --------------------------------------------------------


def _current(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return current_sales(retail_sales(spark, data_dir), list(columns) or None)


def current_sales_job(spark, data_dir):
    return _current(spark, data_dir)


def sales_duplicate_report_job(spark, data_dir):
    return sales_duplicate_report(retail_sales(spark, data_dir))


def sales_restatements_job(spark, data_dir):
    return sales_restatements(retail_sales(spark, data_dir))


def late_sales_loads_job(spark, data_dir):
    return late_sales_loads(retail_sales(spark, data_dir))


def catalog_conformance_job(spark, data_dir):
    return catalog_conformance(retail_sales(spark, data_dir), read_table(spark, data_dir, "product_catalog"))


def export_sales_by_year_country_job(spark, data_dir):
    """Export the current sales to a fresh folder under the checkpoint folder."""
    from tallyframe.session import scratch_path

    return export_sales_by_year_country(_current(spark, data_dir), scratch_path(spark, "sales_by_year_country"))


def sales_quality_profile_job(spark, data_dir):
    return sales_quality_profile(retail_sales(spark, data_dir))


def country_price_rank_by_product_job(spark, data_dir):
    return country_price_rank_by_product(_current(spark, data_dir, "retailer_country", "product", "revenue", "quantity"))


def price_spread_by_product_job(spark, data_dir):
    return price_spread_by_product(_current(spark, data_dir, "retailer_country", "product", "revenue", "quantity"))


def country_price_index_job(spark, data_dir):
    return country_price_index(_current(spark, data_dir, "retailer_country", "product", "revenue", "quantity"))


def median_unit_price_by_product_job(spark, data_dir):
    return median_unit_price_by_product(_current(spark, data_dir, "product", "revenue", "quantity"))


def unit_price_outliers_job(spark, data_dir):
    return unit_price_outliers(_current(spark, data_dir, "product", "revenue", "quantity"))


def revenue_by_market_region_job(spark, data_dir):
    return revenue_by_market_region(_current(spark, data_dir, "retailer_country", "revenue"), read_table(spark, data_dir, "retail_markets"))


def distinct_products_per_country_job(spark, data_dir):
    return distinct_products_per_country(_current(spark, data_dir, "retailer_country", "product"))


def approx_distinct_products_per_country_job(spark, data_dir):
    return approx_distinct_products_per_country(retail_sales(spark, data_dir))


def approx_revenue_quantiles_by_country_job(spark, data_dir):
    return approx_revenue_quantiles_by_country(_current(spark, data_dir, "retailer_country", "revenue"))


def revenue_trend_by_country_job(spark, data_dir):
    return revenue_trend_by_country(_current(spark, data_dir, "retailer_country", "quarter", "revenue"))


def revenue_by_product_line_year_job(spark, data_dir):
    return revenue_by_product_line_year(_current(spark, data_dir, "product_line", "year", "revenue"))


def revenue_by_country_quarter_job(spark, data_dir):
    return revenue_by_country_quarter(_current(spark, data_dir, "retailer_country", "quarter", "revenue", "quantity"))


def gross_profit_by_country_job(spark, data_dir):
    return gross_profit_by_country(_current(spark, data_dir, "retailer_country", "revenue", "gross_margin"))


def order_method_share_by_country_job(spark, data_dir):
    return order_method_share_by_country(_current(spark, data_dir, "retailer_country", "order_method_type", "revenue"))


def revenue_rollup_product_hierarchy_job(spark, data_dir):
    return revenue_rollup_product_hierarchy(_current(spark, data_dir, "product_line", "product_type", "product", "revenue"))


def revenue_cube_method_retailer_job(spark, data_dir):
    return revenue_cube_method_retailer(_current(spark, data_dir, "order_method_type", "retailer_type", "revenue"))


def yoy_revenue_growth_by_country_job(spark, data_dir):
    return yoy_revenue_growth_by_country(_current(spark, data_dir, "retailer_country", "year", "revenue"))


def top_products_by_country_job(spark, data_dir):
    return top_products_by_country(_current(spark, data_dir, "retailer_country", "product", "revenue"))


def running_revenue_by_country_job(spark, data_dir):
    return running_revenue_by_country(_current(spark, data_dir, "retailer_country", "quarter", "revenue"))


def pareto_products_job(spark, data_dir):
    return pareto_products(_current(spark, data_dir, "product", "revenue"))
