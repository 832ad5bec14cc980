"""Word statistics of incident narratives.

Tokens keep case and punctuation (see :mod:`tallyframe.functions.words`);
normalised words fold case, Unicode form and edge punctuation. Tokenising
and counting are Spark expressions and aggregations; normalisation, which
needs Python's NFKC, runs once per distinct token of a vocabulary that Spark
has already reduced, and is joined back.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.words import normalize_word, normalized_words, tokens
from tallyframe.operators.heavy_hitters import heavy_hitters
from tallyframe.session import freeze, store
from tallyframe.sinks.reports import numbered_report, text, write_report
from tallyframe.sources.tables import read_table

#: A word is common if one in this many rows is its own; so there are at most this many common words.
COMMON_WORDS = 10_000


def incident_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "incident_reports")


def token_rows(reports: DataFrame, *keep: str) -> DataFrame:
    """One row per token of every non-NULL summary (``word`` column)."""
    return reports.where(F.col("summary").isNotNull()).select(*keep, F.explode(tokens(F.col("summary"))).alias("word"))


def unique_reports(reports: DataFrame, *keep: str) -> DataFrame:
    """One row per report id (repeated rows are copies)."""
    return reports.select("report_id", *keep, "summary").dropDuplicates(["report_id"])


def vocabulary(df: DataFrame, token: str = "word") -> DataFrame:
    """``token -> normalised`` for the distinct tokens of ``df`` (normalised may be NULL)."""
    return df.select(F.col(token).alias("_token")).distinct().withColumn("_normal", normalize_word(F.col("_token")))


def normalize_column(df: DataFrame, token: str = "word") -> DataFrame:
    """Replace ``token`` by its normalised word, dropping tokens that normalise to nothing."""
    vocab = vocabulary(df, token)
    joined = df.join(vocab, df[token] == vocab["_token"])
    return joined.where(F.col("_normal").isNotNull()).drop(token, "_token").withColumnRenamed("_normal", token)


def word_count(df: DataFrame, text: str) -> DataFrame:
    """Occurrences of every distinct token (exact bytes) of a text column.

    Tokenising and the partial count run in one stage before the shuffle.
    """
    rows = df.where(F.col(text).isNotNull()).select(F.explode(tokens(F.col(text))).alias("word"))
    return rows.groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))


def word_frequencies(reports: DataFrame) -> DataFrame:
    """Occurrences of every distinct token (exact bytes) over all summaries."""
    return word_count(reports, "summary")


def word_report_lines(freqs: DataFrame) -> DataFrame:
    return freqs.select(F.concat(text(F.col("word")), F.lit("\t"), text(F.col("word_count"))).alias("line"))


def write_word_report(freqs: DataFrame, path: str, replace: bool = False) -> None:
    write_report(word_report_lines(freqs), path, replace=replace)


def normalized_word_frequencies(reports: DataFrame) -> DataFrame:
    """Occurrences of every normalised word: count tokens first, normalise the vocabulary."""
    counts = word_frequencies(reports)
    normal = counts.withColumn("word", normalize_word(F.col("word"))).where(F.col("word").isNotNull())
    return normal.groupBy("word").agg(F.sum("word_count").cast("long").alias("word_count"))


def report_words(reports: DataFrame, *keep: str) -> DataFrame:
    """``report_id, *keep, word, occurrences, report_length`` of normalised words per distinct report.

    ``report_length`` is the number of words in the report, repeats included. The words of a report are sorted and
    counted in its row: the last places of equal words are as far apart as there are words between them. So only texts are
    shuffled, to drop copies, and rows of one report stay together.
    """
    words = unique_reports(reports, *keep).select("report_id", *keep, F.sort_array(normalized_words(F.col("summary"))).alias("words"))
    is_last = lambda place: ~F.get("words", place - 1).eqNullSafe(F.get("words", place))
    places = F.when(F.size("words") > 0, F.sequence(F.lit(1), F.size("words")))
    ends = words.withColumn("ends", F.filter(places, is_last))
    count = lambda end, i: F.struct(
        F.get("words", end - 1).alias("word"), (end - F.coalesce(F.get("ends", i - 1), F.lit(0))).cast("long").alias("occurrences")
    )
    return ends.select("report_id", *keep, F.inline(F.transform("ends", count)), F.size("words").alias("report_length"))


def word_document_frequency(reports: DataFrame) -> DataFrame:
    """Number of distinct reports holding each normalised word."""
    pairs = token_rows(reports.where(F.col("summary").isNotNull()).select("report_id", "summary"), "report_id").distinct()
    words = normalize_column(pairs).select("report_id", "word").distinct()
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("reports"))


def top_words_by_operator(reports: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent normalised words per operator."""
    rows = unique_reports(reports, "operator").where(F.col("operator").isNotNull())
    per = token_rows(rows, "operator").groupBy("operator", "word").agg(F.count(F.lit(1)).alias("occurrences"))
    per = normalize_column(per).groupBy("operator", "word").agg(F.sum("occurrences").cast("long").alias("occurrences"))
    w = Window.partitionBy("operator").orderBy(F.col("occurrences").desc(), F.col("word").asc())
    return (
        per.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("operator", "rank", "word", "occurrences")
    )


def word_bigrams(reports: DataFrame) -> DataFrame:
    """Occurrences of every adjacent token pair."""
    t = tokens(F.col("summary"))
    n = F.greatest(F.size(t) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(t, 1, n), F.slice(t, 2, n), lambda a, b: F.struct(a.alias("first"), b.alias("second")))
    rows = reports.where(F.col("summary").isNotNull()).select(F.inline(pairs))
    return rows.groupBy("first", "second").agg(F.count(F.lit(1)).alias("pair_count"))


def with_document_frequency(words: DataFrame) -> DataFrame:
    """``words`` (one row per report and word) with ``df``, the number of reports that hold the word.

    Most rows are of common words, of which there are at most :data:`COMMON_WORDS` however many reports there are. So
    their numbers are broadcast, and only rows of rarer words are shuffled to be joined.
    """
    df = words.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    is_common = F.col("df") * COMMON_WORDS >= words.select(F.count(F.lit(1))).scalar()
    common = F.broadcast(df.where(is_common))
    rare = words.join(common, "word", "left_anti").join(df.where(~is_common), "word")
    return words.join(common, "word").unionByName(rare)


def tfidf_keywords_per_report(reports: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` words with the highest TF-IDF score in each report."""
    words = freeze(report_words(reports))
    n = words.select(F.count_distinct("report_id")).scalar()
    scored = with_document_frequency(words).withColumn(
        "score", (F.col("occurrences") / F.col("report_length")) * F.ln(n.cast("double") / F.col("df"))
    )
    w = Window.partitionBy("report_id").orderBy(F.col("score").desc(), F.col("word").asc())
    return (
        scored.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("report_id", "rank", "word", "score")
    )


def approx_heavy_hitter_words(reports: DataFrame, support: float = 0.001) -> DataFrame:
    return heavy_hitters(token_rows(reports), support=support)


def approx_distinct_words(reports: DataFrame, rsd: float = 0.005) -> DataFrame:
    return token_rows(reports).agg(F.approx_count_distinct("word", rsd).alias("distinct_estimate"))


def near_duplicate_reports(reports: DataFrame, threshold: float = 0.9, min_words: int = 5) -> DataFrame:
    """Pairs of reports whose word sets have Jaccard similarity >= ``threshold``.

    Exact: no pair is missed. Reports with the same set of words are compared as one, and their pairs are put together
    at the end. Sets that reach the threshold differ in few words, so if the words are dealt out to one part more than
    that, some part is equal in both (:func:`_set_parts`). Only sets with an equal part are compared, first by a sketch
    of 64 bits and then, if that allows it, by their words. So texts stay where they are; hashes of parts are shuffled.
    With a low threshold parts are small and the comparisons many.
    """
    num, den = _fraction(threshold)
    words = F.sort_array(F.array_distinct(normalized_words(F.col("summary"))))
    sets = reports.where(F.col("summary").isNotNull()).select("report_id", words.alias("words")).where(F.size("words") >= min_words)
    set_id = F.struct(_parities(F.col("words")).alias("parities"), F.xxhash64("words").alias("hash"))
    sets = store(sets.withColumn("set_id", set_id), "word_sets")
    members = store(sets.select("report_id", "set_id").dropDuplicates(["report_id"]), "reports_of_sets")

    in_part = Window.partitionBy("level", "part")
    parts = _set_parts(sets, num / den).withColumn("sharing", F.count(F.lit(1)).over(in_part)).where("sharing > 1")
    parts = store(parts.drop("sharing"), "shared_parts")
    side = lambda name: parts.select("level", "part", *(F.col(c).alias(f"{c}_{name}") for c in ("set_id", "size", "own")))
    # Words in one of the sets only; each changes one bit of the parities at most.
    differing = F.bit_count(F.col("set_id_a.parities").bitwiseXOR(F.col("set_id_b.parities")))
    alike = differing * (den + num) <= (F.col("size_a") + F.col("size_b")) * (den - num)
    size_ok = (F.col("size_b") * den >= F.col("size_a") * num) & (F.col("size_a") * den >= F.col("size_b") * num)
    candidates = side("a").where("own_a").join(side("b"), ["level", "part"]).where(size_ok & alike & (~F.col("own_b") | (F.col("set_id_a") < F.col("set_id_b"))))
    candidates = store(candidates.select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")).distinct(), "similar_sets")

    compared = candidates.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
    compared = store(sets.select("set_id", "words").join(compared, "set_id", "left_semi").dropDuplicates(["set_id"]), "compared_sets")
    words_of = lambda side: compared.select(F.col("set_id").alias(side), F.col("words").alias(f"words_{side}"))
    shared = F.size(F.array_intersect("words_a", "words_b"))
    counted = candidates.join(words_of("a"), "a").join(words_of("b"), "b").select(
        "a", "b", shared.alias("inter"), (F.size("words_a") + F.size("words_b") - shared).alias("total")
    )
    close = counted.where(F.col("inter") * den >= F.col("total") * num).select("a", "b", (F.col("inter") / F.col("total")).alias("jaccard"))
    close = store(close, "close_sets")

    report_of = lambda side: members.select(F.col("set_id").alias(side), F.col("report_id").alias(f"report_{side}"))
    pairs = close.join(report_of("a"), "a").join(report_of("b"), "b")
    copies = report_of("a").join(report_of("b"), F.col("a") == F.col("b")).where("report_a < report_b")
    pairs = pairs.select("report_a", "report_b", "jaccard").unionByName(copies.select("report_a", "report_b", F.lit(1.0).alias("jaccard")))
    return pairs.select(
        F.least("report_a", "report_b").alias("report_id_a"), F.greatest("report_a", "report_b").alias("report_id_b"), "jaccard"
    )


def _parities(words: Column) -> Column:
    """64 bits: whether the words that hash to each bit are odd in number."""
    bit = lambda w: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.xxhash64(w), F.lit(64)).cast("int"))
    return F.aggregate(words, F.lit(0).cast("long"), lambda bits, w: bits.bitwiseXOR(bit(w)))


def _set_parts(sets: DataFrame, threshold: float) -> DataFrame:
    """``set_id, size, level, own, part``: hashes of the parts of each word set, of which similar sets share one.

    Rows with the same ``set_id`` count once; only hashes are shuffled for that.
    Sizes form levels, so wide that similar sets are at most one level apart. Each set has parts for its own level and
    for the next one, where it meets larger sets. How many parts a level has follows from its largest sets: those of
    sizes m and n that reach the threshold t differ in at most (m + n) * (1 - t) / (1 + t) words.
    """
    width = math.log(1.001 / threshold)
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    level = F.floor(F.ln(F.size("words")) / width)
    largest = lambda level: F.exp((level + 1) * width)
    differing = lambda level: F.floor(2 * largest(level) * ((1 - threshold) / (1 + threshold)) + 1e-6)
    rows = sets.select("set_id", F.size("words").alias("size"), hashes.alias("hashes"), level.alias("level"))
    level = F.col("level")
    rows = rows.select("*", (differing(level) + 1).alias("n_own"), (differing(level + 1) + 1).alias("n_next"))

    def parts(n: str) -> Column:
        """Each word goes to the part that its hash gives."""
        part = lambda i: F.xxhash64(i, F.filter("hashes", lambda h: F.pmod(h, n) == i))
        return F.transform(F.sequence(F.lit(0).cast("long"), F.col(n) - 1), part)

    rows = rows.select("set_id", "size", "level", parts("n_own").alias("own"), parts("n_next").alias("next")).dropDuplicates(["set_id"])
    levels = F.array(F.struct(level.alias("level"), F.lit(True).alias("own"), F.col("own").alias("parts")), F.struct((level + 1).alias("level"), F.lit(False).alias("own"), F.col("next").alias("parts")))
    return rows.select("set_id", "size", F.inline(levels)).select("set_id", "size", "level", "own", F.explode("parts").alias("part"))


def _fraction(x: float) -> tuple[int, int]:
    f = Fraction(x).limit_denominator(1000)
    return f.numerator, f.denominator


# Jobs over a data folder --------------------------------------------------------------


def word_frequency_text_report_job(spark, data_dir):
    return numbered_report(word_report_lines(word_frequencies(incident_reports(spark, data_dir))))


def word_frequencies_job(spark, data_dir):
    return word_frequencies(incident_reports(spark, data_dir))


def normalized_word_frequencies_job(spark, data_dir):
    return normalized_word_frequencies(incident_reports(spark, data_dir))


def word_document_frequency_job(spark, data_dir):
    return word_document_frequency(incident_reports(spark, data_dir))


def top_words_by_operator_job(spark, data_dir):
    return top_words_by_operator(incident_reports(spark, data_dir))


def word_bigrams_job(spark, data_dir):
    return word_bigrams(incident_reports(spark, data_dir))


def tfidf_keywords_per_report_job(spark, data_dir):
    return tfidf_keywords_per_report(incident_reports(spark, data_dir))


def approx_heavy_hitter_words_job(spark, data_dir):
    return approx_heavy_hitter_words(incident_reports(spark, data_dir))


def approx_distinct_words_job(spark, data_dir):
    return approx_distinct_words(incident_reports(spark, data_dir))


def near_duplicate_reports_job(spark, data_dir):
    return near_duplicate_reports(incident_reports(spark, data_dir))
