"""For each incident report, those with the most similar narratives.

Comparing all reports with one another grows with the square of their number, and so does comparing all that share a
common word. Instead each word, and each pair of a report's weightiest words, names a few champions: the reports in which
it weighs most. A report meets the champions of its own weightiest words and pairs. Those that it shares most weight with
are compared with it in full, so the work grows with the number of reports. Reports that are close share several weighty
words, and pairs of these find them where single words are too common. Reports without telling words in common are
closest to short ones of common words, so the champions of the commonest words are compared with every report.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.plans.words import incident_reports, report_words
from tallyframe.session import freeze, store

#: Weightiest words of a report whose champions it meets, and how many of them form pairs.
PROBED_WORDS = 16
PAIRED_WORDS = 8
#: Champions of each word and pair, and reports that each report is compared with in full.
CHAMPIONS = 10
COMPARED = 32
#: Commonest words, whose champions are compared with every report.
COMMON_WORDS = 500


def word_weights(reports: DataFrame) -> DataFrame:
    """``report_id, words, weights``: numbers of each report's words and their TF-IDF weights, the weightiest first.

    The squares of a report's weights add up to 1. Words without weight and words of a single report, which no other can
    share, are left out after that; so are reports without any others.
    """
    words = store(report_words(reports).drop("report_length"), "report_words")
    held = words.groupBy("word").agg(F.count(F.lit(1)).alias("held"))
    held = store(held.withColumn("number", F.monotonically_increasing_id()), "held_words")
    n = words.select(F.count_distinct("report_id")).scalar().cast("double")
    raw = words.join(held, "word").select("report_id", "number", "held", (F.col("occurrences") * F.ln(n / F.col("held"))).alias("raw"))
    entry = F.struct((-F.col("raw")).alias("low"), "number")
    of_report = raw.where("raw > 0").groupBy("report_id").agg(
        F.sqrt(F.sum(F.col("raw") ** 2)).alias("length"), F.array_sort(F.collect_list(F.when(F.col("held") > 1, entry))).alias("words")
    )
    weights = F.transform("words", lambda x: (-x["low"] / F.col("length")).cast("float"))
    return of_report.where(F.size("words") > 0).select("report_id", F.col("words.number").alias("words"), weights.alias("weights"))


def _word_pairs(vectors: DataFrame, paired: int) -> DataFrame:
    """``report_id, first, second, x, y``: the pairs of each report's weightiest words, and the weights of both."""
    top = F.slice(F.arrays_zip("words", "weights"), 1, paired)
    # The words of a pair in the order of their numbers, so that it is the same pair in every report.
    top = F.array_sort(top)
    pair = lambda a, b: F.struct(a["words"].alias("first"), b["words"].alias("second"), a["weights"].alias("x"), b["weights"].alias("y"))
    pairs = F.flatten(F.transform(top, lambda a, i: F.transform(F.slice(top, i + 2, F.lit(paired)), lambda b: pair(a, b))))
    return vectors.select("report_id", F.inline(pairs))


def _champions(features: DataFrame, champions: int) -> DataFrame:
    """``first, second, best``: the reports in which each feature weighs most, where more than one report has it."""
    place = F.row_number().over(Window.partitionBy("first", "second").orderBy((F.col("x") + F.col("y")).desc(), "report_id"))
    best = features.withColumn("place", place).where(F.col("place") <= champions).groupBy("first", "second")
    best = best.agg(F.collect_list(F.struct(F.col("report_id").alias("similar_id"), F.col("x").alias("u"), F.col("y").alias("v"))).alias("best"))
    return best.where(F.size("best") > 1)


def _cosines(words: pa.Array, weights: pa.Array, their_words: pa.Array, their_weights: pa.Array) -> pa.Array:
    rows = len(words)
    own, theirs = (np.repeat(np.arange(rows), w.value_lengths().to_numpy(zero_copy_only=False)) for w in (words, their_words))
    number = np.unique(np.concatenate([words.flatten().to_numpy(), their_words.flatten().to_numpy()]), return_inverse=True)[1]
    key = number + np.concatenate([own, theirs]) * (len(number) + 1)
    _, a, b = np.intersect1d(key[: len(own)], key[len(own) :], assume_unique=True, return_indices=True)
    x, y = (w.flatten().to_numpy().astype(np.float64) for w in (weights, their_weights))
    return pa.array(np.bincount(own[a], x[a] * y[b], rows))


@functools.cache
def _cosine_udf():
    return F.arrow_udf(_cosines, "double")


def _closest_of(vectors: DataFrame, few: DataFrame, common: list[int], k: int) -> DataFrame:
    """``report_id, similar_id, similarity``: for each report the ``k`` closest of a few others, which every task holds."""
    rows = few.orderBy("report_id").collect()
    ids = np.array([r.report_id for r in rows], np.int64)
    of = np.repeat(np.arange(len(rows)), [len(r.words) for r in rows])
    word = np.array([w for r in rows for w in r.words], np.int64)
    weight = np.array([x for r in rows for x in r.weights], np.float64)
    common = np.sort(np.array(common, np.int64))
    is_common = np.isin(word, common)
    dense = np.zeros((len(common), len(rows)))
    dense[np.searchsorted(common, word[is_common]), of[is_common]] = weight[is_common]
    by_word = np.argsort(word[~is_common], kind="stable")
    of, word, weight = (a[~is_common][by_word] for a in (of, word, weight))

    def closest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, 256) for b in batches for at in range(0, b.num_rows, 256)):
            n = batch.num_rows
            own = batch.column("report_id").to_numpy()
            row = np.repeat(np.arange(n), batch.column("words").value_lengths().to_numpy())
            w, x = batch.column("words").flatten().to_numpy(), batch.column("weights").flatten().to_numpy().astype(np.float64)
            among = np.isin(w, common)
            mine = np.zeros((n, len(common)))
            mine[row[among], np.searchsorted(common, w[among])] = x[among]
            first, last = np.searchsorted(word, w[~among]), np.searchsorted(word, w[~among], "right")
            times = last - first
            at = np.arange(times.sum()) + np.repeat(first - np.cumsum(times) + times, times)
            place = np.repeat(row[~among], times) * len(ids) + of[at]
            total = mine @ dense + np.bincount(place, np.repeat(x[~among], times) * weight[at], n * len(ids)).reshape(n, -1)
            total[own[:, None] == ids] = 0
            rounded = np.round(total, 12)
            least = np.partition(rounded, -min(k, len(ids)), 1)[:, -min(k, len(ids))]
            found = [(i, j) for i in range(n) for c in [np.flatnonzero((rounded[i] >= least[i]) & (total[i] > 0))] for j in c[np.argsort(-rounded[i, c], kind="stable")[:k]]]
            i, j = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(own[i]), pa.array(ids[j]), pa.array(total[i, j])], ["report_id", "similar_id", "similarity"])

    return vectors.mapInArrow(closest, "report_id long, similar_id long, similarity double")


def similar_incidents(
    reports: DataFrame, k: int = 5, probed: int = PROBED_WORDS, paired: int = PAIRED_WORDS, champions: int = CHAMPIONS, compared: int = COMPARED, common: int = COMMON_WORDS
) -> DataFrame:
    """``report_id, rank, similar_id, similarity``: up to ``k`` other reports by the cosine of their word weights.

    Each similarity is exact, but a closer report may be missed. A report that shares a weighted word with any other gets
    at least one row. Ties go to the smaller ``similar_id``.
    """
    vectors = store(word_weights(reports), "word_weights")
    single = lambda v: v.select("report_id", F.inline(F.arrays_zip("words", "weights"))).select(
        "report_id", F.col("words").alias("first"), F.lit(-1).cast("long").alias("second"), F.col("weights").alias("x"), F.lit(0).cast("float").alias("y")
    )
    top = vectors.select("report_id", *(F.slice(c, 1, probed).alias(c) for c in ("words", "weights")))
    pairs = _word_pairs(vectors, paired)
    best = store(_champions(single(vectors).unionByName(pairs), champions), "champions")

    often = single(vectors).groupBy("first").agg(F.count(F.lit(1)).alias("held")).orderBy(F.desc("held"), "first").limit(common)
    often = [r["first"] for r in often.collect()]
    if not often:
        return vectors.selectExpr("report_id", "0 rank", "report_id similar_id", "0D similarity")
    few = best.where((F.col("second") == -1) & F.col("first").isin(often)).select(F.explode("best.similar_id").alias("report_id")).distinct()
    near = _closest_of(vectors, vectors.join(few, "report_id", "left_semi"), often, k)

    met = single(top).unionByName(pairs).join(best, ["first", "second"]).select("report_id", "x", "y", F.inline("best"))
    met = met.where("report_id <> similar_id").select("report_id", "similar_id", (F.col("x") * F.col("u") + F.col("y") * F.col("v")).cast("float").alias("shared"))
    met = met.repartition("report_id").groupBy("report_id", "similar_id").agg(F.sum("shared").alias("shared"))
    likely = Window.partitionBy("report_id").orderBy(F.desc("shared"), "similar_id")
    chosen = store(met.withColumn("place", F.row_number().over(likely)).where(F.col("place") <= compared).select("report_id", "similar_id"), "compared")

    theirs = vectors.select(F.col("report_id").alias("similar_id"), F.col("words").alias("their_words"), F.col("weights").alias("their_weights"))
    cosine = _cosine_udf()("words", "weights", "their_words", "their_weights")
    found = chosen.join(theirs, "similar_id").join(vectors, "report_id").select("report_id", "similar_id", cosine.alias("similarity"))
    found = found.unionByName(near).groupBy("report_id", "similar_id").agg(F.max("similarity").alias("similarity"))
    # Equal texts may differ in the last digits of their sums.
    order = Window.partitionBy("report_id").orderBy(F.round("similarity", 12).desc(), "similar_id")
    ranked = found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)
    return ranked.select("report_id", "rank", "similar_id", "similarity")


def similar_incidents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_incidents(incident_reports(spark, data_dir))
