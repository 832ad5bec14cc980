"""The clean sales table: one spelling per country, the catalog's hierarchy, quarters as dates, one version per sale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.parsing import QUARTER_PATTERN
from tallyframe.operators.grouped import latest_per_key
from tallyframe.plans.current_sales import distinct_records, retail_sales
from tallyframe.session import scratch_path
from tallyframe.sources.tables import read_table

CONFORMED_KEY = ["country", "order_method_type", "retailer_type", "product", "quarter"]
CONFORMED_COLUMNS = [
    "record_id", "country", "market_region", "order_method_type", "retailer_type", "product_line", "product_type", "product",
    "quarter", "quarter_start", "revenue", "quantity", "gross_margin", "loaded_at",
]


def same_name(name: Column) -> Column:
    """A name without its outer spaces and case."""
    return F.lower(F.trim(name))


def conformed_sales(sales: DataFrame, markets: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per sale, with its market's country name and its product's catalog line and type.

    A country finds the market of the same spelling, else the first by bytes whose name differs in case or outer
    spaces only. Countries are unified before versions are chosen, so a restatement under another spelling replaces
    the earlier record. Records without a valid quarter are left out (:func:`unconformed_sales`).
    """
    exact = markets.select(F.col("country").alias("exact"), F.col("market_region").alias("exact_region"))
    first = markets.groupBy(same_name(F.col("country")).alias("name")).agg(F.min(F.struct("country", "market_region")).alias("first"))
    rows = sales.where(F.col("quarter").rlike(QUARTER_PATTERN))
    rows = rows.join(exact, rows["retailer_country"] == exact["exact"], "left").join(first, same_name(F.col("retailer_country")) == first["name"], "left")
    rows = rows.select(
        *sales.columns,
        F.coalesce("exact", "first.country", "retailer_country").alias("country"),
        F.when(F.col("exact").isNotNull(), F.col("exact_region")).otherwise(F.col("first.market_region")).alias("market_region"),
    )
    latest = latest_per_key(rows.drop("retailer_country", "source_file", "year"), CONFORMED_KEY, ["loaded_at", "record_id"])
    own = catalog.select(F.col("product").alias("known"), F.col("product_line").alias("line"), F.col("product_type").alias("type"))
    part = lambda group: F.regexp_extract("quarter", QUARTER_PATTERN, group).cast("int")
    return latest.join(own, latest["product"] == own["known"], "left").withColumns({
        "product_line": F.when(F.col("known").isNotNull(), F.col("line")).otherwise(F.col("product_line")),
        "product_type": F.when(F.col("known").isNotNull(), F.col("type")).otherwise(F.col("product_type")),
        "quarter_start": F.make_date(part(2), part(1) * 3 - 2, F.lit(1)),
    }).select(*CONFORMED_COLUMNS)


def unconformed_sales(sales: DataFrame) -> DataFrame:
    """The records that the clean table leaves out: their quarter can't be read, as in leaked header lines."""
    return distinct_records(sales.where(~F.coalesce(F.col("quarter").rlike(QUARTER_PATTERN), F.lit(False))))


def write_conformed_sales(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """Write the clean table to ``path/sales`` and the records left out to ``path/quarantine``; return the former."""
    sales = retail_sales(spark, data_dir)
    unconformed_sales(sales).write.parquet(f"{path}/quarantine")
    conformed_sales(sales, read_table(spark, data_dir, "retail_markets"), read_table(spark, data_dir, "product_catalog")).write.parquet(f"{path}/sales")
    return spark.read.parquet(f"{path}/sales")


def conformed_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_conformed_sales(spark, data_dir, scratch_path(spark, "conformed_sales"))
