"""Readers for the jobs' plain-text inputs, by path or URI.

The stored tables already carry raw lines; these readers produce the same
shapes straight from text files or folders, so the jobs also run on files
as exports deliver them. ``spark.read.text`` accepts LF, CR and
CRLF line ends, reads every file of a folder and skips names starting with
``_`` or ``.``.
"""

from __future__ import annotations

from urllib.parse import unquote, urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, StringType, StructField, StructType

from tallyframe.sources.campaign import strict_duration_lines
from tallyframe.sources.numeric import classify_numeric_lines
from tallyframe.sources.price_reports import parse_price_reports

# Schema of a sales file, fields in file order.
SALES_SCHEMA = StructType(
    [
        StructField("country", StringType()),
        StructField("order_method", StringType()),
        StructField("retailer_type", StringType()),
        StructField("product_line", StringType()),
        StructField("product_type", StringType()),
        StructField("product", StringType()),
        StructField("year", StringType()),
        StructField("quarter", StringType()),
        StructField("revenue", DecimalType(18, 2)),
        StructField("quantity", DoubleType()),
        StructField("gross_margin", DoubleType()),
    ]
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line: ``file_name``, ``line`` (the file's lines, in no global order)."""
    return spark.read.text(path).select(F.input_file_name().alias("file_name"), F.col("value").alias("line"))


def read_numbered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the files below ``folder``: ``file_name``, ``line_no``, ``line`` and ``arrived_at``.

    ``folder`` is an absolute path or URI, and ``file_name`` the path below it. LF, CR or CRLF ends a line; a
    byte-order mark at a file's start is dropped; blank lines count. ``line_no`` runs from 1 without gaps, also in
    large files that many tasks read: each task numbers the lines of its own block, and one small aggregation gives
    the number of lines in the blocks before it. ``arrived_at`` is when the file was last changed. The files must not
    change while they are read; files whose names start with ``_`` or ``.`` are left out.
    """
    files = spark.read.option("recursiveFileLookup", "true").text(folder)
    where = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    root = "/" + unquote(urlsplit(folder).path).strip("/") + "/"
    lines = files.select(
        F.substring(where, F.locate(root, where) + F.lit(len(root)), F.length(where)).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
        F.col("_metadata.file_modification_time").alias("arrived_at"),
    )
    blocks = lines.groupBy("file_name", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("file_name", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return lines.join(blocks, ["file_name", "block"]).select("file_name", (F.col("at") + F.col("shift")).alias("line_no"), "line", "arrived_at")


def read_sales(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """The eleven-field sales table from comma-separated files.

    Double quotes group a field holding a comma; a doubled quote inside stands for one. A value that does not parse
    (``bad`` as a quantity) reads as NULL and the rest of the row is kept.
    """
    return spark.read.csv(path, schema=SALES_SCHEMA, header=header, mode="PERMISSIVE", emptyValue="", escape='"')


def read_campaign(spark: SparkSession, path: str) -> DataFrame:
    """``month`` (exactly as exported) and ``duration`` of every line the strict parse accepts."""
    lines = read_lines(spark, path).withColumn("line_no", F.lit(None).cast("long"))
    return strict_duration_lines(lines).where(F.col("reason").isNull()).select("month", "duration")


def read_numeric_rows(spark: SparkSession, path: str, dtype: str = "double") -> DataFrame:
    """``values`` of every good numeric line, as ``array<double>`` or ``array<float>``."""
    lines = read_lines(spark, path).withColumn("line_no", F.lit(None).cast("long"))
    good = classify_numeric_lines(lines).where(F.col("status") == "good")
    if dtype == "float":
        return good.select(F.transform("fields", lambda f: f.cast("float")).alias("values"))
    return good.select("values")


def read_avg_prices(spark: SparkSession, path: str) -> DataFrame:
    """``country, product, avg_price`` from saved average-price reports of either layout."""
    lines = read_lines(spark, path).select(F.col("file_name").alias("report_file"), F.lit(None).cast("long").alias("line_no"), "line")
    return parse_price_reports(lines).where(F.col("parsed")).select("country", "product", "avg_price")
