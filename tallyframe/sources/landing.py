"""Loading landed sales files.

A landed file arrives as raw comma-separated lines (``file_name``,
``line_no``, ``line``, ``arrived_at``). Loading:

1. keeps one copy of each ``(file_name, line_no)``: a file delivered twice
   uses its latest delivery, a line captured twice counts once;
2. removes one leading byte-order mark and one trailing carriage return;
3. skips header lines;
4. splits on commas, honouring double-quoted fields;
5. types the eleven fields; a bad revenue or quantity becomes NULL.

Lines that cannot be loaded cleanly go to a quarantine table with a reason,
so bad input is set aside instead of lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType, TimestampType

from tallyframe.functions.parsing import DECIMAL_PATTERN, MONEY_PATTERN, split_csv, typed_if

# The header line of a landed sales file, field names in file order.
SALES_HEADER = (
    "Retailer country,Order method type,Retailer type,Product line,Product type,"
    "Product,Year,Quarter,Revenue,Quantity,Gross margin"
)

# Names of the eleven fields of a sales line, in file order.
SALES_FIELDS = [
    "country",
    "order_method",
    "retailer_type",
    "product_line",
    "product_type",
    "product",
    "year",
    "quarter",
    "revenue",
    "quantity",
    "gross_margin",
]

LANDING_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("arrived_at", TimestampType()),
    ]
)

LOADED_COLUMNS = ["file_name", "line_no", *SALES_FIELDS]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]

REVENUE_TYPE = DecimalType(18, 2)


def latest_delivery(raw: DataFrame) -> DataFrame:
    """One row per ``(file_name, line_no)``: the copy that arrived last."""
    best = F.max(F.struct("arrived_at", "line")).alias("_d")
    return raw.groupBy("file_name", "line_no").agg(best).select(
        "file_name", "line_no", F.col("_d.line").alias("line"), F.col("_d.arrived_at").alias("arrived_at")
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Clean, split and type landed lines, without de-duplicating them.

    Adds ``clean`` (line without BOM and trailing CR), ``is_header``, the
    eleven typed fields and ``reason`` (NULL for a clean line, else
    ``blank``, ``field_count`` or ``bad_number``).
    """
    clean = F.regexp_replace(F.regexp_replace(F.col("line"), "^\ufeff", ""), r"\r\z", "")
    staged = lines.withColumn("clean", clean).withColumn("is_header", F.col("clean") == F.lit(SALES_HEADER))
    staged = staged.withColumn("_fields", split_csv(F.col("clean")))
    width_ok = F.size("_fields") == 11
    typed = [
        F.when(width_ok, F.try_element_at("_fields", F.lit(i + 1))).alias(name) for i, name in enumerate(SALES_FIELDS[:8])
    ]
    revenue_text = F.try_element_at("_fields", F.lit(9))
    quantity_text = F.try_element_at("_fields", F.lit(10))
    margin_text = F.try_element_at("_fields", F.lit(11))
    staged = staged.select(
        *lines.columns,
        "clean",
        "is_header",
        *typed,
        F.when(width_ok, typed_if(revenue_text, MONEY_PATTERN, REVENUE_TYPE)).alias("revenue"),
        F.when(width_ok, typed_if(quantity_text, DECIMAL_PATTERN, "double")).alias("quantity"),
        F.when(width_ok, typed_if(margin_text, DECIMAL_PATTERN, "double")).alias("gross_margin"),
        width_ok.alias("_width_ok"),
        (revenue_text.rlike(MONEY_PATTERN) & quantity_text.rlike(DECIMAL_PATTERN)).alias("_numbers_ok"),
    )
    reason = (
        F.when(F.col("clean") == "", F.lit("blank"))
        .when(~F.col("_width_ok"), F.lit("field_count"))
        .when(~F.col("_numbers_ok") | F.col("revenue").isNull() | F.col("quantity").isNull(), F.lit("bad_number"))
    )
    return staged.withColumn("reason", reason).drop("_width_ok", "_numbers_ok")


def parse_landing(raw: DataFrame) -> DataFrame:
    """De-duplicate and classify the raw landing table (header lines removed)."""
    return classify_lines(latest_delivery(raw)).where(~F.col("is_header"))


def _latest_parsed(raw: DataFrame, wanted: Column, columns: list[str]) -> DataFrame:
    """``columns`` of every line whose latest delivery is ``wanted``, with its arrival.

    Lines are parsed before they are grouped, so the shuffle carries only the columns asked for, and of other lines
    just their arrival. Exact copies collapse before it.
    """
    own = [c for c in columns if c not in ("file_name", "line_no")]
    version = F.struct("arrived_at", F.when(wanted, F.struct(*own)).alias("row")).alias("latest")
    latest = classify_lines(raw).select("file_name", "line_no", version).groupBy("file_name", "line_no").agg(F.max("latest").alias("latest"))
    row = {c: F.col(f"latest.row.{c}").alias(c) for c in own}
    return latest.where("latest.row is not null").select(*(row.get(c, c) for c in columns), "latest.arrived_at")


def loaded_with_arrival(raw: DataFrame, columns: list[str] = LOADED_COLUMNS) -> DataFrame:
    """Like :func:`load_sales_landing`, with ``arrived_at`` of the latest delivery."""
    return _latest_parsed(raw, ~F.col("is_header") & F.col("country").isNotNull(), columns)


def load_sales_landing(raw: DataFrame, columns: list[str] = LOADED_COLUMNS) -> DataFrame:
    """Typed sales lines: one row per de-duplicated line with exactly eleven fields."""
    return loaded_with_arrival(raw, columns).select(*columns)


def quarantine_sales_lines(raw: DataFrame) -> DataFrame:
    """Every landed line that cannot be loaded cleanly, with its reason."""
    return _latest_parsed(raw, ~F.col("is_header") & F.col("reason").isNotNull(), QUARANTINE_COLUMNS).select(*QUARANTINE_COLUMNS)
