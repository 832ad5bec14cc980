"""Cluster vectors around centroids, exactly, without measuring every distance in every round.

Each vector keeps its distances to all centroids and the round in which they were measured. A centroid that has since
moved by m in total changed any distance by m at most, so the old distances still bound the new ones. m is the
distance between the centroid's places then and now; summing the moves of each round would give a looser bound. The
places of all rounds are kept for this. Only vectors whose nearest centroid the bounds leave open are measured anew,
with whole numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from tallyframe.llm.staging import stored

#: Rounding errors of square roots stay far below this share of a distance.
SLACK = 1e-9


def squared_distances(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distances of whole-number vectors to a centroid."""
    apart = vectors - centroid
    return np.einsum("ij,ij->i", apart, apart)


def reassign(vectors: np.ndarray, cluster: np.ndarray, measured: np.ndarray, distances: np.ndarray, places: np.ndarray) -> int:
    """Move each vector to its nearest centroid, the first of equals, and return how many had to be measured.

    ``places`` holds the centroids of every round so far, the newest last. ``cluster``, ``measured`` (the round of the
    distances, -1 if there is none) and ``distances`` are brought up to date in place.
    """
    moved = np.sqrt(((places - places[-1]).astype(float) ** 2).sum(-1))[measured]
    own = np.take_along_axis(distances + moved, cluster[:, None], 1)[:, 0]
    nearest_other = distances - moved
    np.put_along_axis(nearest_other, cluster[:, None], np.inf, 1)
    open_ = np.flatnonzero((measured < 0) | (nearest_other.min(1) <= own * (1 + SLACK) + SLACK))
    if len(open_):
        found = np.stack([squared_distances(vectors[open_], c) for c in places[-1]], 1)
        cluster[open_] = found.argmin(1)
        distances[open_] = np.sqrt(found)
        measured[open_] = len(places) - 1
    return len(open_)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], pa.array(values.ravel()))


def _round(places: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch.column("_vector"), places.shape[2])
            if len(places) == 1:
                cluster, measured = np.zeros(len(vectors), np.int64), np.full(len(vectors), -1)
                distances = np.zeros((len(vectors), places.shape[1]))
            else:
                cluster, measured = (batch.column(c).to_numpy().copy() for c in ("cluster", "_measured"))
                distances = _matrix(batch.column("_distances"), places.shape[1]).copy()
            reassign(vectors, cluster, measured, distances, places)
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), batch.column("_vector"), pa.array(cluster), pa.array(measured), _lists(distances)],
                ["_id", "_vector", "cluster", "_measured", "_distances"],
            )

    return of


def cluster(vectors: DataFrame, centroids: Sequence[Sequence[int]], rounds: int, *, id: str = "id", vector: str = "vector") -> tuple[DataFrame, list[list[int]]]:
    """Run ``rounds`` rounds of k-means from the given centroids; return the assignment and the last centroids.

    ``vector`` holds arrays of whole numbers, all as long as the centroids, without NULLs. A round assigns every
    vector to the nearest centroid (the first of equals), then moves each centroid to the rounded-down mean of its
    vectors; one without vectors stays. The vectors are assigned once more at the end: columns ``id``, ``cluster`` and
    the squared ``distance``. Repeated rows count each; an empty table gives no rows and leaves the centroids; other
    columns are ignored. Squared distances must fit a 64-bit number.

    The vectors stay in Spark's cache between rounds. A lost part of it is computed again, with the same result. The
    assignment is written to the shared folder.
    """
    places = np.array([centroids], np.int64)
    width = places.shape[2]
    state = vectors.select(F.col(id).alias("_id"), F.col(vector).cast("array<long>").alias("_vector"))
    added = [StructField("cluster", LongType()), StructField("_measured", LongType()), StructField("_distances", ArrayType(DoubleType()))]
    schema = StructType([*state.schema, *added])
    held = []
    for _ in range(rounds):
        state = state.mapInArrow(_round(places), schema).persist(StorageLevel.MEMORY_AND_DISK)
        sums = state.groupBy("cluster").agg(F.count(F.lit(1)), *(F.sum(F.col("_vector")[i]) for i in range(width))).collect()
        for old in held:
            old.unpersist()
        held = [state]
        now = places[-1].copy()
        for which, count, *total in sums:
            now[which] = [t // count for t in total]
        if (now == places[-1]).all():  # later rounds would change nothing
            break
        places = np.concatenate([places, now[None]])
    last = state.mapInArrow(_round(places), schema)
    near = F.element_at(F.lit(places[-1].tolist()).cast("array<array<long>>"), (F.col("cluster") + 1).cast("int"))
    apart = F.aggregate(F.zip_with("_vector", near, lambda a, b: (a - b) * (a - b)), F.lit(0).cast("long"), lambda a, b: a + b)
    found = stored(last.select(F.col("_id").alias(id), F.col("cluster").cast("int").alias("cluster"), apart.alias("distance")), "clusters")
    for old in held:
        old.unpersist()
    return found, places[-1].tolist()
