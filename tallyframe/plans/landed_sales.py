"""Sales analyses over the landed sales files.

All of them start from :func:`tallyframe.sources.landing.load_sales_landing`
(one typed row per de-duplicated landed line). Keys are compared as exact
bytes: ``' Chile'`` and ``'Chile'`` are different countries and ``''`` is a
country.

Averages are quantity-weighted: ``sum(revenue) / sum(quantity)`` over the
lines where both are known. A line with a missing revenue or quantity adds
to neither sum, but its group still appears (with a NULL price if nothing
counts). Revenue is summed as an exact decimal and converted to double once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.grouped import ratio_of_sums, top_by_group
from tallyframe.operators.ranks import number_rows
from tallyframe.sinks.reports import float_text, numbered_report, tab_line, text, write_report
from tallyframe.session import freeze
from tallyframe.sources.landing import LOADED_COLUMNS, QUARANTINE_COLUMNS, load_sales_landing, parse_landing, quarantine_sales_lines
from tallyframe.sources.tables import read_table


def landed(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Typed landed sales lines of the data folder: all their columns, or those named."""
    return load_sales_landing(read_table(spark, data_dir, "sales_landing"), list(columns) or LOADED_COLUMNS)


def write_landing_load(raw: DataFrame, table_path: str, quarantine_path: str, replace: bool = False) -> None:
    """Load landed files once and write both the typed lines and the quarantine as tables.

    The de-duplicated, classified lines are materialised once in the
    checkpoint folder, so the two writes do not parse the landing twice.
    """
    parsed = freeze(parse_landing(raw))
    mode = "overwrite" if replace else "errorifexists"
    parsed.where(F.col("country").isNotNull()).select(*LOADED_COLUMNS).write.mode(mode).parquet(table_path)
    parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS).write.mode(mode).parquet(quarantine_path)


def _counted(loaded: DataFrame) -> tuple:
    both = F.col("revenue").isNotNull() & F.col("quantity").isNotNull()
    return F.when(both, F.col("revenue")), F.when(both, F.col("quantity"))


def revenue_by_country(loaded: DataFrame) -> DataFrame:
    """Exact revenue total per country; lines with unknown revenue are dropped."""
    return (
        loaded.where(F.col("revenue").isNotNull())
        .groupBy("country")
        .agg(F.sum("revenue").alias("total_revenue"))
    )


def revenue_by_country_year(loaded: DataFrame) -> DataFrame:
    """Exact revenue total per country and year (summing over years gives the country total)."""
    return (
        loaded.where(F.col("revenue").isNotNull())
        .groupBy("country", "year")
        .agg(F.sum("revenue").alias("total_revenue"))
    )


def avg_price_by_country(loaded: DataFrame) -> DataFrame:
    """Quantity-weighted average price per country."""
    rev, qty = _counted(loaded)
    return loaded.groupBy("country").agg(ratio_of_sums(rev, qty).alias("avg_price"))


def avg_price_by_country_product(loaded: DataFrame) -> DataFrame:
    """Quantity-weighted average price per country and product."""
    rev, qty = _counted(loaded)
    return loaded.groupBy("country", "product").agg(ratio_of_sums(rev, qty).alias("avg_price"))


def priciest_market_per_product(loaded: DataFrame) -> DataFrame:
    """For each product, the country paying the highest average price.

    One plan from landed lines to result: aggregate per (country, product),
    then an arg-max per product (ties to the smallest country).
    """
    prices = avg_price_by_country_product(loaded)
    return top_by_group(prices, ["product"], "avg_price", "country").select("product", "country", "avg_price")


def mean_unit_price_by_country(loaded: DataFrame) -> DataFrame:
    """Unweighted mean of per-line unit prices (revenue / quantity) per country."""
    unit = F.try_divide(F.col("revenue").cast("double"), F.col("quantity"))
    usable = F.col("revenue").isNotNull() & F.col("quantity").isNotNull() & (F.col("quantity") != 0)
    return loaded.groupBy("country").agg(F.avg(F.when(usable, unit)).alias("avg_price"))


def quarantine_summary(quarantine: DataFrame) -> DataFrame:
    """Quarantined lines per landed file and reason, to spot broken deliveries."""
    return quarantine.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("lines"))


def avg_price_report_lines(prices: DataFrame) -> DataFrame:
    """``<country>, <product>,<TAB><price>`` lines of the average-price report.

    Readers split the key at its first ``", "``, so a country whose name
    holds ``", "`` does not read back whole from this layout.
    """
    key = F.concat(text(F.col("country")), F.lit(", "), text(F.col("product")), F.lit(","))
    return prices.select(tab_line(key, float_text(F.col("avg_price"))).alias("line"))


def avg_price_text_report(prices: DataFrame) -> DataFrame:
    """The report lines numbered from 1 in ascending byte order of the line."""
    return number_rows(avg_price_report_lines(prices), ["line"], "line_no").select(
        F.col("line_no").cast("long"), "line"
    )


def avg_prices_by_product_order(prices: DataFrame) -> DataFrame:
    """Average prices numbered by product, then country (byte order)."""
    numbered = number_rows(prices, ["product", "country"], "position")
    return numbered.select(F.col("position").cast("long"), "product", "country", "avg_price")


def revenue_report_lines(totals: DataFrame) -> DataFrame:
    return totals.select(tab_line(text(F.col("country")), text(F.col("total_revenue"))).alias("line"))


def revenue_year_report_lines(totals: DataFrame) -> DataFrame:
    key = F.concat(text(F.col("country")), F.lit(" - "), text(F.col("year")))
    return totals.select(tab_line(key, text(F.col("total_revenue"))).alias("line"))


def avg_price_country_report_lines(prices: DataFrame) -> DataFrame:
    return prices.select(tab_line(text(F.col("country")), float_text(F.col("avg_price"))).alias("line"))


def priciest_report_lines(best: DataFrame) -> DataFrame:
    """`` <product>,<TAB><country>,<price>`` lines of the priciest-market report."""
    key = F.concat(F.lit(" "), text(F.col("product")), F.lit(","))
    value = F.concat(text(F.col("country")), F.lit(","), float_text(F.col("avg_price")))
    return best.select(tab_line(key, value).alias("line"))


def write_priciest_report(best: DataFrame, path: str, replace: bool = False) -> None:
    write_report(priciest_report_lines(best), path, replace=replace)


# Jobs over a data folder --------------------------------------------------


PRICED = ["country", "product", "revenue", "quantity"]


def load_sales_landing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed(spark, data_dir)


def quarantine_sales_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_sales_lines(read_table(spark, data_dir, "sales_landing"))


def quarantine_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quarantine_summary(quarantine_sales_lines(read_table(spark, data_dir, "sales_landing")))


def revenue_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_country(landed(spark, data_dir, "country", "revenue"))


def revenue_by_country_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return revenue_by_country_year(landed(spark, data_dir, "country", "year", "revenue"))


def avg_price_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_price_by_country(landed(spark, data_dir, "country", "revenue", "quantity"))


def avg_price_by_country_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_price_by_country_product(landed(spark, data_dir, *PRICED))


def priciest_market_per_product_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return priciest_market_per_product(landed(spark, data_dir, *PRICED))


def mean_unit_price_by_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return mean_unit_price_by_country(landed(spark, data_dir, "country", "revenue", "quantity"))


def avg_price_text_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_price_text_report(avg_price_by_country_product(landed(spark, data_dir, *PRICED)))


def priciest_market_text_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return numbered_report(priciest_report_lines(priciest_market_per_product(landed(spark, data_dir, *PRICED))))


def avg_prices_by_product_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_prices_by_product_order(avg_price_by_country_product(landed(spark, data_dir, *PRICED)))
