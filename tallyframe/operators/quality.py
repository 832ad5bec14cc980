"""The three policies for bad values, as column operations.

* :func:`split_invalid` sets rows with a bad required value aside: a group
  of only bad rows disappears from later aggregates.
* :func:`mask_incomplete` keeps every row but, when any measure is bad,
  counts none of them, so a ratio of sums never mixes rows.
* :func:`require_valid` fails the job on a bad value; the check is part of
  the consumed column, so column pruning cannot drop it.

"Bad" means NULL, or NaN for floating-point columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def _ok(df: DataFrame, columns: Sequence[str]) -> Column:
    floats = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    ok = F.lit(True)
    for c in columns:
        good = F.col(c).isNotNull()
        if c in floats:
            good = good & ~F.isnan(c)
        ok = ok & good
    return ok


def split_invalid(df: DataFrame, required: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejected)`` by whether every required column holds a good value."""
    ok = _ok(df, required)
    return df.where(ok), df.where(~ok)


def mask_incomplete(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Set all ``measures`` to NULL in rows where any of them is bad."""
    ok = _ok(df, measures)
    return df.select(*[F.when(ok, F.col(c)).alias(c) if c in measures else F.col(c) for c in df.columns])


def require_valid(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Fail when evaluated if any required column holds a bad value."""
    ok = _ok(df, required)
    out = df
    for c in required:
        message = F.concat(F.lit(f"bad value in required column {c}"))
        out = out.withColumn(c, F.when(ok, F.col(c)).otherwise(F.raise_error(message).cast(df.schema[c].dataType)))
    return out
