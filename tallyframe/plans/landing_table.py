"""Bringing landed lines into the sales table, and landing traffic.

:func:`merge_landing_into_sales` upserts landed lines into the current
sales table by sales key, the newest version winning, in one plan over both
tables. :mod:`tallyframe.plans.merged_table` keeps the result as a stored
table and merges new deliveries into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from tallyframe.operators.grouped import latest_per_key
from tallyframe.sources.landing import LANDING_SCHEMA, loaded_with_arrival
from tallyframe.sources.tables import SALES_KEY, read_table
from tallyframe.sources.text_files import read_numbered_lines

MERGED_COLUMNS = [
    *SALES_KEY,
    "product_line",
    "product_type",
    "year",
    "revenue",
    "quantity",
    "gross_margin",
    "version_at",
    "origin",
    "record_id",
    "file_name",
    "line_no",
]

MERGED_SCHEMA = StructType(
    [
        *[StructField(c, StringType()) for c in SALES_KEY],
        StructField("product_line", StringType()),
        StructField("product_type", StringType()),
        StructField("year", StringType()),
        StructField("revenue", DecimalType(18, 2)),
        StructField("quantity", DoubleType()),
        StructField("gross_margin", DoubleType()),
        StructField("version_at", TimestampType()),
        StructField("origin", StringType()),
        StructField("record_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
    ]
)


def table_candidates(current: DataFrame) -> DataFrame:
    """Current sales rows as merge candidates (origin ``table``)."""
    return current.select(
        *SALES_KEY,
        "product_line",
        "product_type",
        "year",
        "revenue",
        "quantity",
        "gross_margin",
        F.col("loaded_at").alias("version_at"),
        F.lit("table").alias("origin"),
        F.col("record_id").cast("long"),
        F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("long").alias("line_no"),
    )


def landing_candidates(loaded: DataFrame, *more: str) -> DataFrame:
    """Loaded landed lines as merge candidates (origin ``landing``), with the columns named in ``more``."""
    return loaded.select(
        F.col("country").alias("retailer_country"),
        F.col("order_method").alias("order_method_type"),
        "retailer_type",
        "product",
        "quarter",
        "product_line",
        "product_type",
        "year",
        "revenue",
        "quantity",
        "gross_margin",
        F.col("arrived_at").alias("version_at"),
        F.lit("landing").alias("origin"),
        F.lit(None).cast("long").alias("record_id"),
        "file_name",
        "line_no",
        *more,
    )


def merge_landing_into_sales(current: DataFrame, loaded: DataFrame) -> DataFrame:
    """One row per sales key: the candidate with the latest ``version_at``.

    Ties go to ``landing`` over ``table``, then to the larger file name and
    line number. One union and one aggregation: no join.
    """
    candidates = table_candidates(current).unionByName(landing_candidates(loaded)).withColumn(
        "_origin_rank", F.when(F.col("origin") == "landing", 1).otherwise(0)
    )
    merged = latest_per_key(candidates, SALES_KEY, ["version_at", "_origin_rank", "file_name", "line_no"])
    return merged.select(*MERGED_COLUMNS)


def land_text_files(spark: SparkSession, folder: str, table_path: str, replace: bool = False) -> DataFrame:
    """Take the text files below ``folder`` into a landing table at ``table_path``, one row per line, and return it."""
    read_numbered_lines(spark, folder).write.mode("overwrite" if replace else "errorifexists").parquet(table_path)
    return spark.read.schema(LANDING_SCHEMA).parquet(table_path)


def landing_volume_by_arrival_hour(raw: DataFrame) -> DataFrame:
    """Landed lines and distinct files per hour of arrival (UTC), all traffic counted.

    ``window()`` aligns hours to the epoch, so the result does not depend on
    the session time zone; the same grouping runs on the landing stream.
    """
    return raw.groupBy(F.window("arrived_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("file_name").alias("files")
    )


def sales_landing_delivery_report(raw: DataFrame) -> DataFrame:
    """Every delivery of every landed file: its number, arrival window and distinct lines.

    A row that arrives more than an hour after the one before it in its file
    starts a new delivery. A line that
    was captured twice counts once.
    """
    arrivals = raw.select("file_name", "arrived_at").distinct()
    in_file = Window.partitionBy("file_name").orderBy("arrived_at")
    gap = F.unix_micros("arrived_at") - F.unix_micros(F.lag("arrived_at").over(in_file))
    marked = arrivals.withColumn("_new", F.coalesce((gap > 3_600_000_000).cast("int"), F.lit(1)))
    numbered = marked.withColumn("delivery_no", F.sum("_new").over(in_file).cast("int")).drop("_new")
    return raw.join(numbered, ["file_name", "arrived_at"]).groupBy("file_name", "delivery_no").agg(
        F.min("arrived_at").alias("first_arrival"),
        F.max("arrived_at").alias("last_arrival"),
        F.count_distinct("line_no").alias("lines"),
    )


def sales_landing_delivery_report_job(spark, data_dir):
    return sales_landing_delivery_report(read_table(spark, data_dir, "sales_landing"))


def merge_landing_into_sales_job(spark, data_dir):
    from tallyframe.plans.current_sales import current_sales, retail_sales

    loaded = loaded_with_arrival(read_table(spark, data_dir, "sales_landing"))
    columns = ["product_line", "product_type", "year", "revenue", "quantity", "gross_margin"]
    return merge_landing_into_sales(current_sales(retail_sales(spark, data_dir), columns), loaded)


def landing_volume_by_arrival_hour_job(spark, data_dir):
    return landing_volume_by_arrival_hour(read_table(spark, data_dir, "sales_landing"))
