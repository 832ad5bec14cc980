"""Shards of near-equal size by histogram sort.

Rows are ordered by a 63-bit key. Exact sizes are counted in ranges of that
order, the ranges that hold a wanted boundary are counted again in finer steps,
and rows move once, after every boundary is known.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.staging import stored

STEP_BITS = 8


@dataclass
class Boundary:
    """A cut before ``key``; ``size`` and ``rows`` lie below it in all."""

    key: int
    size: int
    rows: int


def group_key(text: Column, row_id: Column) -> Column:
    """An order in which equal texts are neighbours: 39 bits of the text's hash, then 24 bits of the id's."""
    mixed = F.shiftleft(F.xxhash64(text), 24).bitwiseOR(F.xxhash64(row_id).bitwiseAND((1 << 24) - 1))
    return mixed.bitwiseAND((1 << 63) - 1)


def find_boundaries(keyed: DataFrame, shares: list[float], tolerance: float = 0.0) -> list[Boundary]:
    """Cuts below which these shares of the total size of ``keyed`` (key long from 0, size long) lie.

    Each round counts the exact size below 256 finer probes in every range that still holds an unsettled cut, so at
    most 256 counts per cut reach the driver at once. A cut is settled when it is within ``tolerance`` (a share of the
    total) of its target, or when single keys are reached: then the nearer side of that key is taken.
    """
    total = keyed.agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    targets = {j: total * share for j, share in enumerate(shares)}
    open_ranges: dict[int, tuple[int, int]] = {0: (0, 0)}  # prefix: size and rows below it
    inside = {j: 0 for j in targets}
    found: dict[int, Boundary] = {}
    for shift in range(64 - STEP_BITS, -1, -STEP_BITS):
        if not inside:
            break
        rows = keyed
        if shift < 64 - STEP_BITS:
            prefixes = keyed.sparkSession.createDataFrame([(p,) for p in open_ranges], "prefix long")
            rows = keyed.join(F.broadcast(prefixes), F.shiftright("key", shift + STEP_BITS) == F.col("prefix"), "left_semi")
        counted: dict[int, list[tuple[int, int, int]]] = {p: [] for p in open_ranges}
        for probe, size, n in rows.groupBy(F.shiftright("key", shift)).agg(F.sum("size"), F.count("*")).collect():
            counted[probe >> STEP_BITS].append((probe, size, n))
        deeper: dict[int, tuple[int, int]] = {}
        for prefix, (size, n) in open_ranges.items():
            cuts = []
            for probe, more, rows_here in sorted(counted[prefix]):
                cuts.append((probe, size, n))
                size, n = size + more, n + rows_here
            cuts.append((max((c[0] for c in cuts), default=prefix << STEP_BITS) + 1, size, n))
            sizes = [c[1] for c in cuts]
            for j in [j for j, p in inside.items() if p == prefix]:
                at = max(0, min(bisect_right(sizes, targets[j]) - 1, len(cuts) - 2))
                near = min(cuts[at : at + 2], key=lambda c: abs(c[1] - targets[j]))
                if abs(near[1] - targets[j]) <= tolerance * total or not shift:
                    found[j] = Boundary(near[0] << shift, near[1], near[2])
                    del inside[j]
                else:
                    inside[j] = cuts[at][0]
                    deeper[cuts[at][0]] = cuts[at][1:]
        open_ranges = deeper
    return [found[j] for j in sorted(found)]


def shard_by_size(rows: DataFrame, key: Column, size: Column, shards: int, *, pieces: int = 16, tolerance: float = 0.004) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    Shards are consecutive ranges of ``key`` (a long from 0 up) whose totals of ``size`` (not NULL) are near equal, within ``tolerance`` of a shard where keys are fine enough.
    Every shard is cut into ``pieces`` ranges that are sorted apart, so a shard may be far larger than one task. Rows
    with one key stay together; an empty table gives no rows. Columns ``shard`` and ``slot`` of the input are replaced.
    """
    keyed = stored(rows.select(key.alias("key"), size.cast("long").alias("size")), "keys")
    parts = shards * pieces
    cuts = find_boundaries(keyed, [j / parts for j in range(1, parts)], tolerance / shards)
    edges = np.array([c.key for c in cuts], np.uint64)

    @F.pandas_udf("int")
    def piece_of(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, keys.to_numpy(np.uint64), "right").astype(np.int32))

    below = [0, *(c.rows for c in cuts)]
    base = [n - below[i // pieces * pieces] for i, n in enumerate(below)]
    starts = F.array(*(F.lit(n).cast("long") for n in base))
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    placed = rows.select(*names, key.alias("_key")).withColumn("_piece", piece_of("_key"))
    place = F.row_number().over(Window.partitionBy("_piece").orderBy("_key", *[c for c, t in rows.select(*names).dtypes if not t.startswith(("map", "variant"))]))
    return placed.select(
        *names,
        F.floor(F.col("_piece") / pieces).cast("int").alias("shard"),
        (F.get(starts, F.col("_piece")) + place - 1).alias("slot"),
    )
