"""Remove byte strings that occur more than once anywhere in a corpus.

A position's rank names the string that starts there: a 64-bit fingerprint. It
is first taken for three quarters of the length, and only at anchors: positions
picked by the text itself, so that equal strings of the full length hold the
same anchor at the same place. Positions around anchors whose rank is shared are
ranked again by the pair of ranks of their two halves. These two steps stand for
the rounds of prefix doubling, which would rank and sort every position of the
corpus at each of the lengths 1, 2, 4 and so on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.staging import stored
from tallyframe.llm.text_batches import RangeHash, frugal, mix, slices


def _inner(length: int) -> int:
    """Bytes from its anchor on that every string holds."""
    return -(-length * 3 // 4)


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, first start, last start): which starts of ``length``-byte strings each anchor stands for.

    A string's anchor is the place in its first quarter with the least hash of the next 8 bytes, the leftmost of equals.
    """
    none = np.zeros(0, np.int64)
    starts = np.diff(offsets) - length + 1
    if (starts <= 0).all():
        return none, none, none
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    ahead = np.empty(len(data) + 8, np.uint64)
    for i in range(8):
        part = np.frombuffer(padded.data, "<u8", (len(padded) - i) // 8, i)
        ahead[i::8] = part[: len(ahead[i::8])]
    if (inner := _inner(length)) < 8:
        ahead &= np.uint64((1 << 8 * inner) - 1)
    least = (mix(ahead) & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(ahead), dtype=np.uint64)
    width, want = 1, length - inner + 1
    while width * 2 <= want:
        least, width = np.minimum(least[:-width], least[width:]), width * 2
    if want > width:
        least = np.minimum(least[: width - want], least[want - width :])
    edge = np.zeros(len(data) + 1, np.int8)
    rows = starts > 0
    edge[offsets[:-1][rows]] = 1
    np.subtract.at(edge, offsets[:-1][rows] + starts[rows], 1)
    at = np.flatnonzero(np.cumsum(edge[:-1], dtype=np.int8))
    anchor = (least[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    return anchor[new], at[new], at[np.concatenate([new[1:], [len(at)]]) - 1]


def _table(names: list[str], columns: list[np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c.view(np.int64) if c.dtype == np.uint64 else c) for c in columns], names)


def _rank_anchors(docs: DataFrame, length: int) -> DataFrame:
    """One row per anchor: the rank of the bytes that all its strings hold, and of all the bytes they reach."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for first, _, data, offsets in slices(batch.column("text")):
                anchor, low, high = _anchors(data, offsets, length)
                if len(anchor):
                    rank = RangeHash(data)
                    row = np.searchsorted(offsets, low, "right") - 1
                    yield _table(["key", "at", "span", "back", "rank", "reach"], [
                        keys[first + row], low - offsets[row], (high - low).astype(np.int32), (anchor - low).astype(np.int32),
                        rank(anchor, anchor + _inner(length)), rank(low, high + length)])

    return docs.select("key", "text").mapInArrow(frugal(of), "key long, at long, span int, back int, rank long, reach long")


def _rank_starts(docs: DataFrame, length: int) -> DataFrame:
    """One row per start inside the ranges of column ``parts``: the pair of half-length ranks that names its string."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, parts = batch.column("key").to_numpy(), batch.column("parts")
            for first, end, data, offsets in slices(batch.column("text")):
                own = parts.slice(first, end - first)
                lists, flat = own.value_lengths().to_numpy(), own.flatten()
                row = np.repeat(np.arange(end - first), lists)
                low, span = flat.field("at").to_numpy() + offsets[row], flat.field("span").to_numpy().astype(np.int64) + 1
                at = np.repeat(low - np.cumsum(span) + span, span) + np.arange(span.sum())
                row = np.repeat(row, span)
                rank, half = RangeHash(data), length // 2
                for i in range(0, len(at), 1 << 20):
                    a, r = at[i : i + (1 << 20)], row[i : i + (1 << 20)]
                    yield _table(["key", "at", "left", "right"], [keys[first + r], a - offsets[r], rank(a, a + half), rank(a + half, a + length)])

    return docs.mapInArrow(frugal(of), "key long, at long, left long, right long")


def _cut(docs: DataFrame, schema: str, kept: list[str]) -> DataFrame:
    """Remove the ranges of column ``parts`` (at, span: the bytes from at to at + span) from each text."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, parts = batch.column("text"), batch.column("parts")
            sizes, removed, spans, rest = [], [], [], []
            for i in range(len(texts)):
                text = texts[i].as_py() or b""
                data, own = np.frombuffer(text, np.uint8), parts[i].values
                sizes.append(len(data))
                if own is None or not len(own):
                    removed.append(0), spans.append(0), rest.append(text)
                    continue
                edge = np.zeros(len(data) + 1, np.int64)
                at, span = own.field("at").to_numpy(), own.field("span").to_numpy()
                np.add.at(edge, at, 1)
                np.subtract.at(edge, at + span, 1)
                gone = np.cumsum(edge[:-1]) > 0
                removed.append(int(gone.sum()))
                spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
                rest.append(data[~gone].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in kept] + [pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(rest, pa.binary())],
                [*kept, "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.mapInArrow(frugal(of), schema)


def remove_repeats(docs: DataFrame, text: str = "text", length: int = 200) -> DataFrame:
    """Replace column ``text`` by ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary, the remaining bytes).

    Every byte covered by a ``length``-byte string that also starts anywhere else, in the same text or another, is
    removed; strings are judged on the input. Matches never cross texts. A NULL text counts as empty and texts shorter
    than ``length`` stay whole. Rows that repeat are copies of each other, so long ones lose everything. An empty table
    gives no rows. Input columns with the new names are replaced.
    """
    kept = [c for c in docs.columns if c not in (text, "n_bytes", "n_removed", "n_spans", "kept")]
    whole = docs.select(*(F.col(c).alias(f"_{i}") for i, c in enumerate(kept)), F.col(text).cast("binary").alias("text"))
    plain = [c for c, t in whole.dtypes if not t.startswith(("map", "variant"))]
    whole = whole.withColumn("key", F.xxhash64(*plain))
    anchors = _rank_anchors(whole, length)

    # Anchors whose rank is unique stand for unique strings only.
    shared = anchors.groupBy("rank").count().where("count > 1").select("rank")
    anchors = stored(anchors.join(shared, "rank", "left_semi"), "anchors")

    # Where all that an anchor's strings reach is shared, every one of them is. Elsewhere they are ranked one by one.
    same = ["rank", "reach", "span", "back"]
    reaches = anchors.groupBy(*same).agg(F.count("*").alias("n"), F.min(F.struct("key", "at")).alias("one"))
    mixed = reaches.groupBy("rank").agg(F.min("n").alias("least")).where("least = 1").select("rank")
    parts = reaches.join(mixed, "rank", "left_semi").groupBy("one.key").agg(F.collect_list(F.struct("one.at", "span")).alias("parts"))
    starts = stored(_rank_starts(whole.select("key", "text").join(parts, "key"), length), "starts")
    repeated = starts.groupBy("left", "right").count().where("count > 1").select("left", "right")
    single = starts.join(repeated, ["left", "right"], "left_semi").select("key", "at", F.lit(length).cast("long").alias("span"))
    runs = anchors.join(reaches.where("n > 1").select(*same), same, "left_semi").select("key", "at", (F.col("span") + length).cast("long").alias("span"))
    gone = stored(single.union(runs).groupBy("key").agg(F.collect_list(F.struct("at", "span")).alias("parts")), "repeated")

    names = [f"_{i}" for i in range(len(kept))]
    fields = whole.select(*names).schema
    schema = fields.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")
    cut = _cut(whole.join(gone, "key", "left").select(*names, "text", "parts"), schema, names)
    return cut.select(*(F.col(n).alias(c) for n, c in zip(names, kept)), "n_bytes", "n_removed", "n_spans", "kept")
