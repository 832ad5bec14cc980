"""Intermediate results as tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyframe.session import scratch_path

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under ``spark.checkpoint.dir`` and read it back.

    This cuts its lineage: a lost executor costs no earlier step. Spark removes the write's shuffle files as soon as it
    ends, so a job of many steps needs the disk of its largest one only.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, name)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(_CLEANUP, before)
    return spark.read.parquet(path)
