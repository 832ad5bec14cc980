"""Exact ranks within a key (or over all rows) without one task per key.

A window ``partitionBy(key).orderBy(value)`` sends every row of a key to one
task, and a window with no key sends everything to one task. Instead the
rows are range-partitioned on ``(key, value)``: a hot key spreads over many
partitions, each sorted locally. Per partition and key we count rows; the
counts of earlier partitions give each row's global rank within its key.
The counts table has at most (partitions + keys) rows and is joined back.

Used for global numbering of sorted reports and running totals, and as the
exact fallback of :mod:`tallyframe.operators.order_stats`. The sorted data
is checkpointed once (in ``spark.checkpoint.dir``) so both uses see the same
partition layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.session import freeze

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    running: str | None = None,
) -> DataFrame:
    """Add ``_rank`` (1-based position within the key, by ``order``) and ``_n``.

    With ``running`` set, also adds ``_running``: the sum of that column over
    the key's rows up to and including this one. Rows tied in ``order`` get
    distinct consecutive ranks in an unspecified order.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ranged = (
        df.repartitionByRange(*[F.col(k).asc_nulls_first() for k in keys], *order_cols)
        .sortWithinPartitions(*[F.col(k).asc_nulls_first() for k in keys], *order_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
    )
    frozen = freeze(ranged)

    aggs = [F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first")]
    if running:
        aggs.append(F.sum(running).alias("_psum"))
    stats = frozen.groupBy("_part", *keys).agg(*aggs)
    by_key = Window.partitionBy(*keys).orderBy("_part")
    earlier = by_key.rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_before", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0))).withColumn(
        "_n", F.sum("_cnt").over(Window.partitionBy(*keys))
    )
    if running:
        stats = stats.withColumn("_before_sum", F.sum("_psum").over(earlier))
    stats = stats.select(
        F.col("_part").alias("_s_part"),
        *[F.col(k).alias(f"_s_{k}") for k in keys],
        "_before",
        "_n",
        "_first",
        *(["_before_sum"] if running else []),
    )

    cond = frozen["_part"] == stats["_s_part"]
    for k in keys:
        cond = cond & frozen[k].eqNullSafe(stats[f"_s_{k}"])
    joined = frozen.join(stats, cond, "inner")
    out = joined.withColumn("_rank", F.col("_before") + (F.col("_mid") - F.col("_first")) + 1)
    if running:
        local = Window.partitionBy("_part", *keys).orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
        before = F.col("_before_sum")
        out = out.withColumn(
            "_running",
            F.when(before.isNull(), F.sum(running).over(local)).otherwise(before + F.sum(running).over(local)),
        )
    drop = ["_mid", "_part", "_s_part", "_before", "_first", *[f"_s_{k}" for k in keys]]
    if running:
        drop.append("_before_sum")
    return out.drop(*drop)


def number_rows(df: DataFrame, order: Sequence[str | Column], name: str, running: str | None = None) -> DataFrame:
    """Number all rows 1, 2, 3... in ``order`` without moving them to one task.

    With ``running`` set, ``running_<running>`` holds the running sum of that
    column in the same order.
    """
    out = rank_within(df, [], order, running=running).withColumnRenamed("_rank", name).drop("_n")
    if running:
        out = out.withColumnRenamed("_running", f"running_{running}")
    return out
