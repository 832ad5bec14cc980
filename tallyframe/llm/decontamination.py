"""Find benchmark passages in documents, also where words were changed.

Passages are TF-IDF vectors over hashed words. A randomised singular value
decomposition of all passages of the corpus gives a small latent space; windows
of a document that lie near a benchmark passage there are compared with it word
by word, by their longest common subsequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.staging import stored
from tallyframe.llm.text_batches import LOWER, RangeHash, frugal, give_back, slices, word_bounds

FEATURE_BITS = 11
FEATURES = 1 << FEATURE_BITS
DIMENSIONS = 47
PASSAGE = 32
SCALES = (16, 32, 64)
BLOCK = 4
ITEMS_AT_ONCE = 20_000
#: 64-bit words of a signature, which has one bit for each word that occurs in a stretch of text.
SIGNATURE = 16

_CODES = np.arange(256)
#: Bytes that end a word: everything in ASCII but letters and digits.
BETWEEN = (_CODES < 128) & ~np.array([chr(c).isalnum() for c in _CODES])


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, feature and row of every word."""
    start, end, row = word_bounds(data, offsets, BETWEEN)
    word = RangeHash(LOWER[data])(start, end)
    return word, (word >> np.uint64(64 - FEATURE_BITS)).astype(np.int64), row


def _pieces(row: np.ndarray, size: int) -> np.ndarray:
    """Where each run of ``size`` words begins; a row's last run may be shorter."""
    new = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]])) if len(row) else np.zeros(0, np.int64)
    place = np.arange(len(row)) - np.repeat(new, np.diff(np.append(new, len(row))))
    return np.flatnonzero(place % size == 0)


def _sums(table: np.ndarray, feature: np.ndarray, begin: np.ndarray, size: int) -> np.ndarray:
    """The sum of the table's rows over each piece of up to ``size`` words."""
    table = np.concatenate([table, np.zeros((1, table.shape[1]), table.dtype)])
    end = np.append(begin[1:], len(feature))
    total = table[feature[begin]]
    for i in range(1, size):
        at = begin + i
        total += table[np.where(at < end, feature[np.minimum(at, len(feature) - 1)], len(table) - 1)]
    return total


def inverse_frequency(docs: DataFrame) -> np.ndarray:
    """The inverse document frequency of each feature over all passages of the corpus."""

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, passages = np.zeros(FEATURES + 1, np.int64), 0
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0)):
                _, feature, row = _words(data, offsets)
                begin = _pieces(row, PASSAGE)
                number = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(row))))
                key = np.sort(number * FEATURES + feature)
                first = np.concatenate([[True], key[1:] != key[:-1]])[: len(key)]
                seen[:FEATURES] += np.bincount(key[first] % FEATURES, minlength=FEATURES)
                passages += len(begin)
        seen[FEATURES] = passages
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES + 1)), pa.array(seen)], ["feature", "n"])

    sums = docs.select("text").mapInArrow(frugal(of), "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toPandas()
    n = np.zeros(FEATURES + 1)
    n[sums["feature"].to_numpy(np.int64)] = sums["n"]
    return np.log((1 + n[-1]) / (1 + n[:-1])).astype(np.float32)


def latent_space(docs: DataFrame, weight: np.ndarray, seed: int = 5) -> np.ndarray:
    """Map features to a latent space (features x dimensions) by a randomised SVD of all TF-IDF passages.

    With A the passages, each task adds up A'(A R) for a random R; the sum holds the leading singular vectors. They are
    scaled to equal variance. The first one, which all passages share, is left out.
    """
    random = np.random.default_rng(seed).standard_normal((FEATURES, DIMENSIONS + 1)).astype(np.float32)
    names = [f"d{i}" for i in range(DIMENSIONS + 1)]

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weighted, total = random * weight[:, None], np.zeros((FEATURES, DIMENSIONS + 1))
        for batch in batches:
            for _, _, data, offsets in slices(batch.column(0)):
                _, feature, row = _words(data, offsets)
                if len(row):
                    begin = _pieces(row, PASSAGE)
                    number = np.repeat(np.arange(len(begin)), np.diff(np.append(begin, len(row))))
                    for first in range(0, len(begin), 256):
                        own = slice(*np.searchsorted(number, [first, first + 256]))
                        held = np.bincount((number[own] - first) * FEATURES + feature[own], minlength=256 * FEATURES)
                        passages = held.reshape(256, FEATURES).astype(np.float32)
                        total += passages.T @ (passages @ weighted)
        columns = [pa.array((total[:, i] * weight).astype(np.float32)) for i in range(DIMENSIONS + 1)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FEATURES)), *columns], ["feature", *names])

    parts = docs.select("text").mapInArrow(frugal(of), "feature long, " + ", ".join(f"{n} float" for n in names))
    sums = parts.groupBy("feature").agg(*(F.sum(n).alias(n) for n in names)).toPandas()
    sketch = np.zeros((FEATURES, DIMENSIONS + 1))
    sketch[sums["feature"].to_numpy(np.int64)] = sums[names].to_numpy()
    core = random.T.astype(np.float64) @ sketch
    values, vectors = np.linalg.eigh((core + core.T) / 2)
    good = values > max(values.max(), 1e-9) * 1e-6
    left, size, _ = np.linalg.svd(sketch @ vectors[:, good] / np.sqrt(values[good]), full_matrices=False)
    return (left[:, 1:] / np.maximum(size[1:], 1e-9) * weight[:, None]).astype(np.float32)


def _marks(word: np.ndarray) -> np.ndarray:
    """A signature for each word, with the word's bit set."""
    bit = (word & np.uint64(64 * SIGNATURE - 1)).astype(np.int64)
    made = np.zeros((len(word), SIGNATURE), np.uint64)
    made[np.arange(len(word)), bit >> 6] = np.uint64(1) << (bit & 63).astype(np.uint64)
    return made


class Stretches:
    """Signatures of any stretch of words, each from two overlapping runs of 2, 4, 8, ... words' blocks."""

    def __init__(self, word: np.ndarray, longest: int):
        self.runs = [np.bitwise_or.reduceat(_marks(word), np.arange(0, len(word), BLOCK))]
        while (width := 1 << len(self.runs) - 1) * 2 <= min(longest // BLOCK + 2, len(self.runs[0])):
            last = self.runs[-1]
            self.runs.append(last[:-width] | last[width:])

    def __call__(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Signatures of the words from ``low`` to ``high``; words that share a block with them may be in."""
        low, high = low // BLOCK, -(-high // BLOCK)
        level = np.frexp(high - low)[1] - 1
        found = np.empty((len(low), SIGNATURE), np.uint64)
        for i in np.unique(level).tolist():
            at = level == i
            found[at] = self.runs[i][low[at]] | self.runs[i][high[at] - (1 << i)]
        return found


def common_words(one: list[int], other: list[int]) -> int:
    """Length of the longest common subsequence, one machine word of the table at a time."""
    places: dict[int, int] = {}
    for i, word in enumerate(one):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(one)) - 1
    rest = full
    for word in other:
        if hit := rest & places.get(word, 0):
            rest = (rest + hit | rest - hit) & full
    return len(one) - rest.bit_count()


@dataclass
class Passages:
    """Benchmark passages with their latent vectors, by the window size that suits their length."""

    ids: list
    words: list[list[int]]
    sets: list[set[int]] = field(default_factory=list)
    vectors: dict[int, np.ndarray] = field(default_factory=dict)
    owners: dict[int, np.ndarray] = field(default_factory=dict)
    sizes: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    signatures: np.ndarray = field(default_factory=lambda: np.zeros((0, SIGNATURE), np.uint64))

    @classmethod
    def of(cls, items: list[tuple], space: np.ndarray) -> Passages:
        made = cls([], [])
        vectors, owners, signatures = {s: [] for s in SCALES}, {s: [] for s in SCALES}, []
        for item_id, text in items:
            data = np.frombuffer((text or "").encode(), np.uint8)
            word, feature, _ = _words(data, np.array([0, len(data)]))
            if not len(word):
                continue
            scale = max([s for s in SCALES if s <= len(word)], default=SCALES[0])
            for start in {0, max(0, len(word) - scale)}:
                vectors[scale].append(space[feature[start : start + scale]].sum(0))
                owners[scale].append(len(made.ids))
            made.ids.append(item_id)
            made.words.append(word.tolist())
            made.sets.append(set(made.words[-1]))
            signatures.append(np.bitwise_or.reduce(_marks(word)))
        for s in SCALES:
            if owners[s]:
                made.vectors[s], made.owners[s] = _unit(np.array(vectors[s], np.float32)), np.array(owners[s])
        if signatures:
            made.sizes, made.signatures = np.array([*map(len, made.words)]), np.array(signatures)
        return made


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _near(passages: Passages, space: np.ndarray, feature: np.ndarray, row: np.ndarray, word: np.ndarray, cosine: float, least: float) -> Iterator[tuple[int, int]]:
    """(first word, passage) of windows whose latent vector is near a passage's.

    Windows around which more than 1 - ``least`` of the passage's words are certain to be missing are left out.
    """
    if not len(passages.sizes):
        return
    stretches = Stretches(word, 3 * int(passages.sizes.max()))
    begin = _pieces(row, BLOCK)
    blocks = np.concatenate([_sums(space, feature, begin, BLOCK), np.zeros((1, space.shape[1]), np.float32)])
    own = row[begin]
    new = np.searchsorted(own, own)
    row_end = np.searchsorted(own, own, "right")
    for scale, vectors in passages.vectors.items():
        at = np.flatnonzero((np.arange(len(own)) - new) % (scale // 4 // BLOCK) == 0)
        for part in range(0, len(at), 2048):
            a = at[part : part + 2048]
            windows = blocks[a]
            for i in range(1, scale // BLOCK):
                windows += blocks[np.where(a + i < row_end[a], a + i, len(blocks) - 1)]
            length = np.sqrt(np.einsum("ij,ij->i", windows, windows))
            near = np.flatnonzero(windows @ vectors.T >= cosine * np.maximum(length, 1e-9)[:, None])
            window, query = np.divmod(near, len(vectors))
            for some in range(0, len(near), 1 << 16):
                first, item = begin[a[window[some : some + (1 << 16)]]], passages.owners[scale][query[some : some + (1 << 16)]]
                size = passages.sizes[item]
                around = stretches(np.maximum(first - size, 0), np.minimum(first + 2 * size, len(word)))
                missing = np.bitwise_count(passages.signatures[item] & ~around).sum(1, dtype=np.int64)
                may = missing <= (1 - least) * size
                yield from zip(first[may].tolist(), item[may].tolist())


def find_leaks(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", cosine: float = 0.4, share: float = 0.8, share_with_answer: float = 0.6, answer_words: int = 5) -> DataFrame:
    """Add ``leaks`` to every row: an array of (item_id, share) of the benchmark passages that its text holds.

    ``benchmark`` has item_id and text. A passage is held if ``share`` of its words occur in order in a stretch of about
    its length, or ``share_with_answer`` of them and its last ``answer_words`` words, where questions keep their answer,
    unbroken. ASCII case and punctuation do not matter. NULL texts and texts without words hold nothing and are held by
    nothing; repeated rows are searched each; an empty table gives no rows. A column ``leaks`` of the input is replaced.

    The benchmark is searched for in blocks of 20,000 passages, each in a pass of its own over the documents, so no task
    holds more than one. What a pass found is written to the shared folder, with the documents, before the next one.
    """
    texts = docs.select(F.col(text).alias("text"))
    weight = inverse_frequency(texts)
    space = latent_space(texts, weight)
    names = [c for c in docs.columns if c != "leaks"]
    kind = benchmark.schema["item_id"].dataType.simpleString()
    empty = F.array().cast(f"array<struct<item_id:{kind},share:double>>")
    found, shared = docs.select(*names, empty.alias("leaks")), None
    for items in batched(benchmark.select("item_id", "text").toLocalIterator(), ITEMS_AT_ONCE):
        if shared:
            found = stored(found, "leaks")
            shared.unpersist()
        shared = docs.sparkSession.sparkContext.broadcast((Passages.of([tuple(i) for i in items], space), space))
        search = _searcher(shared, found.schema["leaks"].dataType, cosine, share, share_with_answer, answer_words)
        found = found.select(*names, F.concat("leaks", search(F.col(text))).alias("leaks"))
    return found


def _searcher(shared, returns, cosine: float, share: float, share_with_answer: float, answer_words: int):
    @F.arrow_udf(returns)
    def search(column: pa.Array) -> pa.Array:
        passages, space = shared.value
        found: list[list[dict]] = [[] for _ in range(len(column))]
        for first, _, data, offsets in slices(column):
            word, feature, row = _words(data, offsets)
            if not len(word):
                continue
            best: dict[tuple[int, int], float] = {}
            for at, item in _near(passages, space, feature, row, word, cosine, min(share, share_with_answer)):
                key = (first + int(row[at]), item)
                if best.get(key) == 1:
                    continue
                own = passages.words[item]
                low, high = np.searchsorted(row, row[at]), np.searchsorted(row, row[at], "right")
                around = word[max(low, at - len(own)) : min(high, at + 2 * len(own))].tolist()
                if len(passages.sets[item].difference(around)) > (1 - min(share, share_with_answer)) * len(own):
                    continue  # too many words are missing, whatever their order
                same = common_words(own, around) / len(own)
                answer = own[-answer_words:]
                if same >= share or same >= share_with_answer and any(around[i : i + len(answer)] == answer for i in range(len(around))):
                    best[key] = max(same, best.get(key, 0))
            for (i, item), same in sorted(best.items()):
                found[i].append({"item_id": passages.ids[item], "share": same})
        give_back()
        return pa.array(found, pa.list_(pa.struct([("item_id", _arrow(returns)), ("share", pa.float64())])))

    return search.asNondeterministic()  # else Spark would search again for each filter on the result


def _arrow(returns) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(returns.elementType["item_id"].dataType)
