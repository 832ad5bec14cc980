"""Reading the stored tables of a data folder.

Each table is one Parquet dataset named ``<folder>/<table>.parquet``. Jobs
select only the columns they use, so the Parquet scan reads just those
columns, and their filters are pushed into the scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from the data folder ``base_dir``."""
    return spark.read.parquet(table_path(base_dir, name))


def read_if_present(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none yet; any other fault is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


SALES_KEY = ["retailer_country", "order_method_type", "retailer_type", "product", "quarter"]

RETAIL_SALES_COLUMNS = [
    "record_id",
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
    "source_file",
    "loaded_at",
]
