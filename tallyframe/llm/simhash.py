"""Near-duplicate documents by SimHash fingerprints and deletion variants."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from tallyframe.llm.components import components
from tallyframe.llm.staging import stored
from tallyframe.llm.text_batches import frugal

SEED = 42
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)
_PLACES = (np.arange(8) * 256)[None, :]


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The signed 64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist())
    hashes = np.frombuffer(b"".join([xxh64_digest(joined[a:b], SEED) for a, b in spans]), np.uint8).reshape(-1, 8)
    counts = np.bincount((hashes + _PLACES).ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int.from_bytes(np.packbits(counts.ravel() * 2 > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = 4) -> DataFrame:
    """Replace column ``text`` by ``fingerprint`` (long); ASCII letters are lower-cased, words end at white space."""
    kept = [c for c in docs.columns if c not in (text, "fingerprint")]
    schema = docs.select(*kept, F.lit(0).cast("long").alias("fingerprint")).schema

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(x.as_py(), shingle_words) for x in batch.column("_text")], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [prints], [*kept, "fingerprint"])

    return docs.select(*kept, F.col(text).cast("binary").alias("_text")).mapInArrow(frugal(of), schema)


def _variants(prints: DataFrame, max_bits: int) -> DataFrame:
    """Every fingerprint under each of its 64 keys: a segment with one of its bits taken out.

    With max_bits // 2 + 1 segments, two fingerprints within the distance differ by at most one bit in some segment,
    so they share the key that leaves this bit out.
    """
    parts = max_bits // 2 + 1
    keys = []
    for bits in np.array_split(np.arange(64), parts):
        low, width = int(bits[0]), len(bits)
        value = F.shiftrightunsigned("fingerprint", low).bitwiseAND((1 << width) - 1 if width < 64 else -1)
        for i in range(width):
            keys.append(F.struct(F.lit(low + i).cast("byte").alias("bit"), value.bitwiseAND(~(1 << i) if i < 63 else (1 << 63) - 1).alias("rest")))
    return prints.select("fingerprint", F.explode(F.array(*keys)).alias("k")).select("fingerprint", "k.bit", "k.rest")


def _joined(bit: np.ndarray, rest: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[list[int], list[int]]:
    """Links that connect, in each run of equal keys, what pairs within the distance connect: fewer than its rows."""
    same = np.concatenate([[False], (bit[1:] == bit[:-1]) & (rest[1:] == rest[:-1]), [False]])
    run = np.cumsum(~same[:-1])
    root = list(range(len(prints)))
    labels = np.arange(len(prints))
    left, right = [], []

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    at, lag = np.flatnonzero(same[1:]), 1
    while len(at):
        near = at[(np.bitwise_count(prints[at] ^ prints[at + lag]) <= max_bits) & (labels[at] != labels[at + lag])]
        for i in near.tolist():
            a, b = find(i), find(i + lag)
            if a != b:
                root[max(a, b)] = min(a, b)
                left.append(i)
                right.append(i + lag)
        if len(near):
            labels = np.array(root)
            while (labels[labels] != labels).any():
                labels = labels[labels]
        lag += 1
        at = at[at + lag < len(prints)]
        at = at[run[at] == run[at + lag]]
    return left, right


def links(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) between different fingerprints whose components are those of all pairs within ``max_bits`` bits.

    Within each shared key every pair is compared, but only links that join two groups leave the task, so the output
    grows with the number of fingerprints even where thousands lie close together.
    """

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int8), np.zeros(0, np.int64), np.zeros(0, np.int64)]

        def linked(cols: list[np.ndarray]) -> pa.RecordBatch:
            left, right = _joined(cols[0], cols[1], cols[2].view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(cols[2][left]), pa.array(cols[2][right])], ["a", "b"])

        for batch in batches:
            cols = [np.concatenate([h, batch.column(i).to_numpy(zero_copy_only=False)]) for i, h in enumerate(held)]
            whole = len(cols[0])
            while whole and cols[0][whole - 1] == cols[0][-1] and cols[1][whole - 1] == cols[1][-1]:
                whole -= 1
            held = [c[whole:] for c in cols]
            if whole:
                yield linked([c[:whole] for c in cols])
        if len(held[0]):
            yield linked(held)

    keyed = _variants(prints.select("fingerprint").distinct(), max_bits).select("bit", "rest", "fingerprint")
    return keyed.repartition("bit", "rest").sortWithinPartitions("bit", "rest").mapInArrow(frugal(of), "a long, b long").distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Return (doc_id, fingerprint long, component_id) for every row of ``docs``.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; ``component_id`` is the smallest id
    reachable over links, the row's own included. NULL, empty and blank texts have fingerprint 0 and are linked like
    others. Repeated rows stay repeated, other columns are ignored, and an empty table gives no rows.
    """
    marked = stored(fingerprints(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text", shingle_words), "fingerprints")
    groups = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("low"))
    joined = components(links(groups, max_bits))
    groups = groups.join(joined, groups.fingerprint == joined.node, "left").select(
        "fingerprint", "low", F.coalesce("component", "fingerprint").alias("component"))
    least = groups.groupBy("component").agg(F.min("low").alias("component_id"))
    named = groups.join(least, "component").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(F.col("doc_id").alias(doc_id), "fingerprint", "component_id")
