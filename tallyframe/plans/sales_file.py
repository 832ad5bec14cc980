"""Current sales as one file in the layout of the landed sales files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.render import plain_double_string
from tallyframe.plans.current_sales import current_sales, retail_sales
from tallyframe.session import scratch_path
from tallyframe.sinks.csv_file import csv_field, write_csv_file
from tallyframe.sources.landing import SALES_HEADER

#: The fields of a landed sales file, by their names in the sales table.
FILE_COLUMNS = [
    "retailer_country",
    "order_method_type",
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


def sales_records(sales: DataFrame) -> DataFrame:
    """One column, ``record``: each sale as a line of a landed sales file."""
    kinds = dict(sales.dtypes)
    shown = lambda c: plain_double_string(F.col(c)) if kinds[c] == "double" else F.col(c).cast("string")
    return sales.select(F.concat_ws(",", *[csv_field(shown(c)) for c in FILE_COLUMNS]).alias("record"))


def write_sales_file(sales: DataFrame, path: str, replace: bool = False) -> DataFrame:
    """Write ``sales`` as one sorted CSV file; see :func:`tallyframe.sinks.csv_file.write_csv_file`."""
    return write_csv_file(sales_records(sales), SALES_HEADER, path, replace)


def sales_csv_file_job(spark: SparkSession, data_dir: str) -> DataFrame:
    current = current_sales(retail_sales(spark, data_dir), FILE_COLUMNS)
    return write_sales_file(current, scratch_path(spark, "sales") + ".csv")
