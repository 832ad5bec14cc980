"""Grouped operators built from single hash aggregations.

Each operator here is one ``groupBy().agg()``: Spark runs a partial
aggregation before the shuffle and a final one after it, so a hot key (one
country holding a third of the rows) is pre-reduced on every executor
instead of landing whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def top_by_group(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    label: str,
    value_name: str | None = None,
    label_name: str | None = None,
) -> DataFrame:
    """Arg-max per group: the ``label`` with the largest non-NULL ``value``.

    Ties go to the smallest label in byte order. A group whose values are
    all NULL still appears, with NULL label and value. Computed as the
    minimum of ``(-value, label)`` so it is a plain mergeable aggregate.
    """
    value_name = value_name or value
    label_name = label_name or label
    best = F.min(
        F.when(F.col(value).isNotNull(), F.struct((-F.col(value)).alias("neg"), F.col(label).alias("label")))
    ).alias("_best")
    return df.groupBy(*keys).agg(best).select(
        *keys,
        F.col("_best.label").alias(label_name),
        (-F.col("_best.neg")).alias(value_name),
    )


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Keep, for each key, the row that is largest by ``order``.

    NULL key values form their own group (``groupBy`` compares them as
    equal). Exact copies of a row collapse on the way. All columns of ``df``
    are returned unchanged, in their original order.
    """
    payload = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*_cols(order), *_cols(payload))).alias("_v")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in [*order, *payload]]).select(
        *df.columns
    )


def ratio_of_sums(numerator: Column, denominator: Column) -> Column:
    """``sum(numerator) / sum(denominator)`` as a double, NULL for a zero or missing divisor."""
    return F.try_divide(F.sum(numerator).cast("double"), F.sum(denominator).cast("double"))
