"""Language identification by prediction by partial matching over bytes.

Each language has a tree of byte contexts of up to three bytes. A byte seen
after a context costs its frequency there; for an unseen one the escape
probability is paid and the next shorter context asked. The language that codes
a text in the fewest bits wins. Statistics are frozen after training, so every
context's cost of every byte is worked out once, in advance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.text_batches import frugal, give_back, slices

UNDETERMINED = "und"


def _contexts(codes: np.ndarray, offsets: np.ndarray, pad: int) -> list[np.ndarray]:
    """The bytes one, two and three places before each byte of its row; ``pad`` before a row's start."""
    found = []
    for back in (1, 2, 3):
        before = np.empty_like(codes)
        before[back:] = codes[:-back] if len(codes) > back else codes[:0]
        for i in range(back):
            starts = offsets[:-1] + i
            before[starts[starts < offsets[1:]]] = pad
        found.append(before)
    return found


@dataclass
class ContextTrees:
    """Frozen code lengths: ``bits[node, symbol, language]``; ``node_of`` finds the longest known context."""

    languages: list[str]
    symbol_of: np.ndarray
    node_of: np.ndarray
    bits: np.ndarray

    @classmethod
    def freeze(cls, counts: pd.DataFrame, least_seen: int = 4) -> ContextTrees:
        """Build the trees from (lang, gram, n): how often each byte follows three others, as one big-endian number.

        A context seen fewer than ``least_seen`` times in all languages is left to its shorter ones.
        """
        languages = sorted(counts["lang"].unique())
        lang = np.searchsorted(languages, counts["lang"].to_numpy())
        grams = counts["gram"].to_numpy(np.int64)
        n = counts["n"].to_numpy(np.float64)
        seen = np.union1d(grams & 255, [32])
        symbol_of = np.zeros(256, np.int64)
        symbol_of[seen] = np.arange(1, len(seen) + 1)
        size = len(seen) + 1
        symbol = symbol_of[grams & 255]
        before = [symbol_of[(grams >> (8 * back)) & 255] for back in (1, 2, 3)]
        node_of = np.zeros((size, size, size), np.int32)
        levels, parents = [], np.full((1, size, len(languages)), 8.0)
        total_nodes, place = 0, np.zeros(1, np.int64)
        for order in range(4):
            context = np.zeros(len(grams), np.int64)
            for back in reversed(before[:order]):
                context = context * size + back
            known, where = np.unique(context, return_inverse=True)
            often = np.bincount(where, n) >= (least_seen if order else 0)
            fresh = np.cumsum(often) - 1
            known, take = known[often], often[where]
            if not len(known):
                break
            above = parents[np.searchsorted(place, known % size ** max(order - 1, 0))] if order else np.repeat(parents, len(known), 0)
            seen_n = np.zeros((len(known), size, len(languages)))
            np.add.at(seen_n, (fresh[where[take]], symbol[take], lang[take]), n[take])
            total, kinds = seen_n.sum(1, keepdims=True), (seen_n > 0).sum(1, keepdims=True)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, -np.log2(kinds / (total + kinds)), 0)
                bits = np.where(seen_n > 0, -np.log2(seen_n / (total + kinds)), above + escape)
            ids = total_nodes + np.arange(len(known))
            last, middle, oldest = known % size, known // size % size, known // size**2
            if order == 0:
                node_of[:] = 0
            elif order == 1:
                node_of[:, :, last] = ids
            elif order == 2:
                node_of[:, middle, last] = ids
            else:
                node_of[oldest, middle, last] = ids
            levels.append(bits.astype(np.float32))
            total_nodes, parents, place = total_nodes + len(known), bits, known
        return cls(languages, symbol_of.astype(np.int32), node_of.ravel(), np.concatenate(levels).reshape(-1, len(languages)))

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Bits that each language needs for each row."""
        result = np.zeros((len(offsets) - 1, len(self.languages)))
        full = offsets[1:] > offsets[:-1]
        if full.any():
            size = round(len(self.node_of) ** (1 / 3))
            codes = self.symbol_of[data]
            one, two, three = _contexts(codes, offsets, self.symbol_of[32])
            nodes = self.node_of[(three * size + two) * size + one]
            result[full] = np.add.reduceat(self.bits[nodes * size + codes], offsets[:-1][full], axis=0, dtype=np.float64)
        return result


def train(labelled: DataFrame, *, docs_per_language: int = 400, least_seen: int = 4) -> ContextTrees | None:
    """Learn from the whole texts of at most ``docs_per_language`` rows (doc_id, text, lang) of each language.

    The rows with the least hash of doc_id are taken; their ids, a few hundred for each language, go to every task. Rows with a NULL text or lang teach nothing; without any other
    row the result is None.
    """
    usable = labelled.where("text is not null and lang is not null").select("doc_id", "lang", F.lower("text").alias("text"))
    order = Window.partitionBy("lang").orderBy("h", "doc_id")
    chosen = usable.select("doc_id", "lang", F.xxhash64("doc_id").alias("h")).withColumn("i", F.row_number().over(order))
    chosen = chosen.where(F.col("i") <= docs_per_language).select("doc_id", "lang").distinct()

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch.column("lang").dictionary_encode()
            lang = names.indices.to_numpy().astype(np.int64)
            for first, end, data, offsets in slices(batch.column("text")):
                codes = data.astype(np.int64)
                one, two, three = _contexts(codes, offsets, 32)
                key = np.repeat(lang[first:end], np.diff(offsets)) << 32 | three << 24 | two << 16 | one << 8 | codes
                key, n = np.unique(key, return_counts=True)
                yield pa.RecordBatch.from_arrays([names.dictionary.take(pa.array(key >> 32)), pa.array(key & 0xFFFFFFFF), pa.array(n)], ["lang", "gram", "n"])

    counted = usable.join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi").select("lang", "text").mapInArrow(frugal(grams), "lang string, gram long, n long")
    counts = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    return ContextTrees.freeze(counts, least_seen) if len(counts) else None


def identify(docs: DataFrame, trees: ContextTrees | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, judged on its whole lower-cased text.

    The score is the language's probability among all learned ones, each equally likely beforehand. A text that is NULL
    or has no letter, and every text without trees, is ``und`` with score 0; ties go to the first language by name.
    Input columns with the new names are replaced; an empty table gives no rows.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    if trees is None:
        return docs.select(*kept, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    @F.arrow_udf("lang_pred string, score double")
    def judge(texts: pa.Array) -> pa.Array:
        trees, names, scores = shared.value, [], []
        for _, _, data, offsets in slices(texts):
            bits = trees.code_lengths(data, offsets)
            best = bits.argmin(1)
            names.extend(np.array(trees.languages, object)[best])
            scores.extend(1 / np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000)).sum(1))
        give_back()
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    judge = judge.asNondeterministic()  # else Spark would judge again for each filter on the result
    has_letter = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    judged = docs.select(*kept, has_letter.alias("_letters"), judge(F.lower(text)).alias("_found"))
    return judged.select(*kept, F.when(F.col("_letters"), F.col("_found.lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
                         F.when(F.col("_letters"), F.col("_found.score")).otherwise(0.0).alias("score"))
