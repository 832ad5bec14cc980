"""Quality rules for documents: counts of bad signs, then likelihood-ratio tests of the words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.ngram_ratio import buckets
from tallyframe.llm.text_batches import WHITE, RangeHash, mix, per_row, slices, word_bounds
from tallyframe.operators.order_stats import order_statistics

WINDOW = 8
#: Words of a stretch that is judged by itself, so that a few bad words count in a long text.
STRETCH = 16
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated_lines(data: np.ndarray, offsets: np.ndarray, first_word: np.ndarray, hashes: RangeHash) -> np.ndarray:
    """Lines of each row that hold a word and equal an earlier line of the row."""
    breaks = np.flatnonzero(data == 10)
    start = np.union1d(offsets[:-1], breaks + 1)
    start = start[start < len(data)]
    row = np.searchsorted(offsets, start, "right") - 1
    end = np.minimum(np.append(start[1:], len(data)), offsets[row + 1])
    end -= (end > start) & (data[end - 1] == 10)
    word_at = np.searchsorted(first_word, start)
    has_word = np.append(first_word, len(data) + 1)[word_at] < end
    row, key = row[has_word], hashes(start[has_word], end[has_word])
    kept = np.unique(np.stack([row.astype(np.uint64), key], 1), axis=0)[:, 0].astype(np.int64)
    n = len(offsets) - 1
    return np.bincount(row, minlength=n) - np.bincount(kept, minlength=n)


def _repeated_words(word: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """Words of each row inside eight-word windows that the row holds twice or more."""
    n = len(word) - WINDOW + 1
    if n <= 0:
        return np.zeros(rows, np.int64)
    key = np.zeros(n, np.uint64)
    for i in range(WINDOW):
        key = key * np.uint64(0xD1342543DE82EF95) + word[i : i + n]
    inside = np.flatnonzero(row[:n] == row[WINDOW - 1 :])
    key = mix(mix(key[inside]) + row[inside].astype(np.uint64))
    order = np.argsort(key)
    equal = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(key), bool)
    twice[order[1:][equal]] = True
    twice[order[:-1][equal]] = True
    edge = np.zeros(len(word) + 1, np.int64)
    edge[inside[twice]] += 1
    edge[inside[twice] + WINDOW] -= 1
    return np.bincount(row[np.cumsum(edge[:-1]) > 0], minlength=rows)


def _least_stretch(score: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """The least mean score of any `STRETCH` neighbouring words of each row; of all words if there are fewer."""
    least = np.bincount(row, score, rows) / np.maximum(np.bincount(row, minlength=rows), 1)
    n = len(score) - STRETCH + 1
    inside = np.flatnonzero(row[:n] == row[STRETCH - 1 :]) if n > 0 else np.zeros(0, np.int64)
    if len(inside):
        total = sum(score[i : i + n] for i in range(STRETCH))
        long, first = np.unique(row[inside], return_index=True)
        least[long] = np.minimum.reduceat(total[inside], first) / STRETCH
    return least


def measure(docs: DataFrame, ratio: np.ndarray, text: str = "text") -> DataFrame:
    """Add the counts, ``llr`` and ``least_llr``; both are 0 without words.

    ``llr`` is the mean log-likelihood ratio of a text's n-grams, ``least_llr`` that of the single words in its worst
    stretch of 16.

    Words end at white space; ``word_chars`` counts code points in words. NULL counts as empty; rows that repeat are
    measured each; an empty table gives no rows. Input columns with the new names are replaced.
    """
    kept = [c for c in docs.columns if c not in (text, *MEASURES, "llr", "least_llr")]
    schema = docs.select(*kept).schema
    for name in MEASURES:
        schema = schema.add(name, "long")
    schema = schema.add("llr", "double").add("least_llr", "double")

    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in slices(batch.column("_text")):
                n = last - first
                start, end, row = word_bounds(data, offsets)
                hashes = RangeHash(data)
                found, of_row = buckets(data, start, end, row)
                score = np.bincount(of_row, ratio[found], n) / np.maximum(np.bincount(of_row, minlength=n), 1)
                columns = [np.bincount(row, minlength=n), per_row(~WHITE[data] & ((data & 0xC0) != 0x80), offsets), per_row(SYMBOLS[data], offsets),
                           _repeated_lines(data, offsets, start, hashes), _repeated_words(hashes(start, end), row, n)]
                least = _least_stretch(ratio[found[: len(start)]], row, n)
                rows = batch.slice(first, n)
                yield pa.RecordBatch.from_arrays([rows.column(c) for c in kept] + [pa.array(c.astype(np.int64)) for c in columns] + [pa.array(score), pa.array(least)],
                                                 [*kept, *MEASURES, "llr", "least_llr"])

    return docs.select(*kept, F.col(text).alias("_text")).mapInArrow(of, schema)


def thresholds(clean: DataFrame, lost: float = 0.01) -> tuple[float, float]:
    """The ``llr`` and the ``least_llr`` below which at most ``lost`` of these measured clean texts lie, each.

    The texts must not be among those that the ratio calls trusted, as texts fit their own counts too well. Without any,
    the thresholds let everything pass.
    """
    names = ("llr", "least_llr")
    values = clean.select(F.inline(F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in names))))
    rank = {"threshold": (lost, lambda n: F.floor(F.lit(lost) * (n - 1)) + 1)}
    found = dict(order_statistics(values, ["name"], "value", rank).select("name", "threshold").collect())
    return tuple(found.get(c, -np.inf) for c in names)


def judge(measured: DataFrame, threshold: float, least_threshold: float = -np.inf, *, least_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """Add ``base_failed`` (too few words, or too large a percentage of repeated ones) and ``kept``.

    A document is kept if it passes that base, its mean log-likelihood ratio reaches ``threshold`` and that of its worst
    stretch ``least_threshold``.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("llr") >= threshold) & (F.col("least_llr") >= least_threshold))
