"""Frequent items in bounded memory."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(words: DataFrame, support: float = 0.001) -> DataFrame:
    """Words making up at least ``support`` of all tokens, with estimated counts.

    Spark's frequent-items sketch never estimates a tracked word too low, and at
    this size too high by at most a quarter of ``support`` of all tokens. So no
    word with the support is missed, and none below three quarters of it appears.
    """
    most = ceil(2 / support)
    found = words.where(F.col("word").isNotNull()).agg(
        F.count("word").alias("total"), F.expr(f"approx_top_k(word, {most}, {ceil(10.5 / support)})").alias("top")
    )
    items = found.select("total", F.inline("top").alias("word", "estimated_count"))
    return items.where(F.col("estimated_count") >= support * F.col("total")).select("word", "estimated_count")
