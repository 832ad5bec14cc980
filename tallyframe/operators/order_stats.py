"""Exact order statistics per key without shuffling every row.

To find the value at rank r of a key holding n values:

1. one aggregation gives n and approximate quantiles at growing distances
   around r/n (``percentile_approx``; its rank error is at most n / accuracy).
   The nearest two that are sure to lie three ranks or more apart from r
   enclose its value: the *band*;
2. a second aggregation counts, per key, the values below the band and the
   occurrences of each distinct value inside it; values outside the band
   collapse into one counter per key during the map-side partial
   aggregation, so only the band crosses the shuffle;
3. a running count over the band's distinct values (a few per key) finds
   the value whose cumulative count first reaches r.

The result is exact. If a key's target rank is not inside its band
(the sketch bound failed), that key is answered by the range-partitioned
rank operator instead, so the answer stays exact either way. A hot key costs
one sketch and one band, not a single giant task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.operators.ranks import rank_within
from tallyframe.session import freeze

# A target is (probability used to place the band, rank as a function of n).
Target = tuple[float, Callable[[Column], Column]]


def _match(left: DataFrame, right: DataFrame, keys: Sequence[str], prefix: str) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(right[f"{prefix}{k}"])
    return cond


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    targets: dict[str, Target],
    count_name: str = "_n",
    extra: Sequence[Column] = (),
    accuracy: int = 1_000,
) -> DataFrame:
    """Per key: ``count_name`` (n), ``extra`` aggregates and each target's exact value.

    NULL values must be removed by the caller; NaN is not supported.
    """
    names = sorted(targets, key=lambda n: targets[n][0])
    # Distances from a target's probability, each twice the one before; the last reaches every value.
    widths = [2.0 / accuracy * 2**i for i in range((accuracy // 2).bit_length() + 1)]
    probs = [q for n in names for w in widths for q in (max(0.0, targets[n][0] - w), min(1.0, targets[n][0] + w))]
    sketch = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.percentile_approx(value, F.array(*[F.lit(q) for q in probs]), accuracy).alias("_bounds"),
        *extra,
    )
    extras = [c for c in sketch.columns if c not in (*keys, count_name, "_bounds")]
    step = F.greatest(F.lit(0), F.least(F.lit(len(widths) - 1), F.ceil(F.log2(3 / (F.col(count_name) * widths[0]))))).cast("int")
    bound = lambda i, side: F.get("_bounds", 2 * (step + i * len(widths)) + side)
    # Pass 1: one small row per key, materialised so the steps below reuse it.
    stats = freeze(
        sketch.select(
            *keys,
            count_name,
            *extras,
            *[bound(i, 0).alias(f"_lo_{n}") for i, n in enumerate(names)],
            *[bound(i, 1).alias(f"_hi_{n}") for i, n in enumerate(names)],
            *[targets[n][1](F.col(count_name)).cast("long").alias(f"_r_{n}") for n in names],
        )
    )

    bounds = stats.select(
        *[F.col(k).alias(f"_k_{k}") for k in keys],
        *[c for n in names for c in (f"_lo_{n}", f"_hi_{n}")],
    )
    joined = df.select(*keys, value).join(bounds, _match(df, bounds, keys, "_k_"), "inner")
    v = F.col(value)
    in_band = F.lit(False)
    for n in names:
        in_band = in_band | v.between(F.col(f"_lo_{n}"), F.col(f"_hi_{n}"))
    # A value outside every band sorts as its gap: just after the highest band
    # ending below it, or just before the first band.
    gap_value = F.col(f"_lo_{names[0]}")
    gap_kind = F.lit(-1)
    for n in names:
        past = F.col(f"_hi_{n}") < v
        gap_value = F.when(past, F.col(f"_hi_{n}")).otherwise(gap_value)
        gap_kind = F.when(past, F.lit(1)).otherwise(gap_kind)
    cells = joined.groupBy(
        *keys,
        F.when(in_band, v).otherwise(gap_value).alias("_v"),
        F.when(in_band, F.lit(0)).otherwise(gap_kind).alias("_side"),
    ).agg(F.count(F.lit(1)).alias("_c"))

    walk = Window.partitionBy(*keys).orderBy("_v", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    walked = cells.withColumn("_cum", F.sum("_c").over(walk)).withColumn("_prev", F.col("_cum") - F.col("_c"))
    ranks = stats.select(*[F.col(k).alias(f"_s_{k}") for k in keys], *[f"_r_{n}" for n in names])
    walked = walked.join(ranks, _match(walked, ranks, keys, "_s_"), "inner")
    found = walked.groupBy(*keys).agg(
        *[
            F.max(
                F.when((F.col("_side") == 0) & (F.col("_prev") < F.col(f"_r_{n}")) & (F.col(f"_r_{n}") <= F.col("_cum")), F.col("_v"))
            ).alias(n)
            for n in names
        ]
    )
    picked = found.select(*[F.col(k).alias(f"_f_{k}") for k in keys], *names)
    # Pass 2 (bands and walk), materialised once: the check below and the caller reuse it.
    result = freeze(
        stats.join(picked, _match(stats, picked, keys, "_f_"), "left").select(*keys, count_name, *extras, *names)
    )
    missing = F.lit(False)
    for n in names:
        missing = missing | F.col(n).isNull()
    if result.where(missing).limit(1).count() == 0:
        return result
    return _with_fallback(df, keys, value, targets, names, result, missing)


def _with_fallback(df, keys, value, targets, names, result, missing):
    """Answer the keys whose band missed a target with the rank operator."""
    failed = result.where(missing).select(*[F.col(k).alias(f"_m_{k}") for k in keys])
    rows = df.select(*keys, value).join(failed, _match(df, failed, keys, "_m_"), "left_semi")
    ranked = rank_within(rows, keys, [value])
    exact = ranked.groupBy(*keys).agg(
        *[F.max(F.when(F.col("_rank") == targets[n][1](F.col("_n")), F.col(value))).alias(f"_x_{n}") for n in names]
    )
    xk = exact.select(*[F.col(k).alias(f"_y_{k}") for k in keys], *[f"_x_{n}" for n in names])
    merged = result.join(xk, _match(result, xk, keys, "_y_"), "left")
    return merged.select(
        *[F.coalesce(F.col(f"_x_{c}"), F.col(c)).alias(c) if c in names else F.col(c) for c in result.columns]
    )


def exact_median(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    median_name: str,
    count_name: str,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Exact median of ``value`` per key (mean of the two middle values for an even count).

    ``extra`` aggregates (for example a mean or a deviation of ``value``)
    are computed in the same pass as the count. NULL values must be removed
    by the caller.
    """
    targets = {
        "_mid_lo": (0.5, lambda n: F.floor((n + 1) / 2)),
        "_mid_hi": (0.5, lambda n: F.floor(n / 2) + 1),
    }
    stats = order_statistics(df.select(*keys, value), keys, value, targets, count_name, extra)
    median = ((F.col("_mid_lo").cast("double") + F.col("_mid_hi").cast("double")) / 2).alias(median_name)
    return stats.select(*[c for c in stats.columns if c not in targets], median)


def interpolated_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probabilities: dict[str, float]
) -> DataFrame:
    """Exact quantiles with linear interpolation between order statistics.

    For probability p over n values the position is ``1 + p * (n - 1)``
    (1-based); the result interpolates between the values at its floor and
    ceiling. Returns one row per key with one column per named probability.
    """
    targets = {}
    for name, p in probabilities.items():
        targets[f"_lo_{name}_v"] = (p, lambda n, p=p: F.floor(1 + F.lit(p) * (n - 1)))
        targets[f"_hi_{name}_v"] = (p, lambda n, p=p: F.ceil(1 + F.lit(p) * (n - 1)))
    stats = order_statistics(df.select(*keys, value), keys, value, targets, "_n")
    picks = []
    for name, p in probabilities.items():
        pos = F.lit(1.0) + F.lit(p) * (F.col("_n") - 1)
        lo, hi = F.col(f"_lo_{name}_v").cast("double"), F.col(f"_hi_{name}_v").cast("double")
        picks.append((lo + (pos - F.floor(pos)) * (hi - lo)).alias(name))
    return stats.select(*keys, *picks)
