"""Log-likelihood ratios between two multinomials over hashed word n-grams.

One model describes trusted text, the other the raw corpus. A text's n-grams
are its words and pairs of neighbouring words, hashed into a fixed number of
buckets, so both models have a fixed size however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.text_batches import LOWER, RangeHash, frugal, mix, slices, word_bounds

BUCKET_BITS = 16

#: Size of the bitmap that keeps most other texts out of a join by id: 8 MB.
ID_BITS = 26


def buckets(data: np.ndarray, start: np.ndarray, end: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, row) of every word and every pair of neighbouring words of a row; ASCII case does not matter."""
    word = RangeHash(LOWER[data])(start, end)
    pair = row[1:] == row[:-1]
    pairs = mix(word[:-1] * np.uint64(3) + word[1:])[pair]
    found = np.concatenate([word, pairs]) >> np.uint64(64 - BUCKET_BITS)
    return found.astype(np.int64), np.concatenate([row, row[1:][pair]])


def count_buckets(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How many n-grams of all whole texts fall into each bucket. Tasks add up first; 65,536 sums reach the driver."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BUCKET_BITS, np.int64)
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0)):
                total += np.bincount(buckets(data, *word_bounds(data, offsets))[0], minlength=len(total))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    sums = docs.select(text).mapInArrow(frugal(of), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << BUCKET_BITS, np.int64)
    counts[sums["bucket"].to_numpy(np.int64)] = sums["n"].to_numpy(np.int64)
    return counts


def log_ratio(trusted: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Natural log of trusted over raw probability of each bucket, both smoothed towards the raw corpus."""
    base = (raw + 1) / (raw.sum() + len(raw))
    smooth = len(raw) / 4
    return np.log((trusted + smooth * base) / (trusted.sum() + smooth)) - np.log(base)


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Ids of all labelled rows of good quality that are not toxic."""
    return labels.where("quality = 1 and coalesce(toxic, 0) = 0 and doc_id is not null").select("doc_id").distinct()


def may_be_among(ids: DataFrame, row_id: str = "doc_id") -> Callable[[Column], Column]:
    """A test that all of these ids pass and few others, from a bitmap over their hashes, of the same size for any number.

    Before a join with the ids, it leaves out most rows that the join would move for nothing.
    """
    slot = lambda value: F.pmod(F.xxhash64(value.cast("string")), F.lit(1 << ID_BITS))
    piece = 1 << 15  # as many bits as Spark puts into one bitmap
    slots = ids.select(slot(F.col(row_id)).alias("slot"))
    pieces = slots.groupBy(F.floor(F.col("slot") / piece).alias("piece")).agg(F.bitmap_construct_agg(F.col("slot") % piece).alias("bits"))
    bits = np.zeros(((1 << ID_BITS) // piece, piece // 8), np.uint8)
    for row in pieces.toLocalIterator():
        bits[row.piece] = np.frombuffer(row.bits, np.uint8)
    bits = bits.ravel()

    @F.arrow_udf("boolean")
    def found(slots: pa.Array) -> pa.Array:
        at = slots.to_numpy(zero_copy_only=False)
        return pa.array((bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool))

    return lambda value: found(slot(value))
