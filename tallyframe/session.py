"""Session helpers: where shared scratch data may live.

Jobs that must cut lineage or stage intermediate tables write under the
folder the cluster names in ``spark.checkpoint.dir``; that folder is shared
by every executor, so a lost executor never loses the data. On a cluster an
unset folder is an error. Only a ``local`` master, where the one machine is
the whole cluster, gets a fresh temporary folder when none is configured.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found and spark.sparkContext.master.startswith("local"):
        found = tempfile.mkdtemp(prefix="tallyframe-checkpoints-")
        spark.sparkContext.setCheckpointDir(found)
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "checkpoints before running jobs that cut lineage"
        )
    return found


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def freeze(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same partitioning and row
    order twice (for example per-partition offsets of a global sort).
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a compressed table in the checkpoint folder and read it back.

    For large tables that several later steps read: :func:`freeze` keeps the exact partitions, but uncompressed.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
