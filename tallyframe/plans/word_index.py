"""An index of the words of incident narratives, to find reports by word or phrase without reading their texts.

The stored index is partitioned by a hash of the word and sorted by word within it, so a lookup reads one partition,
and of that only the row groups that may hold the word. A common word is spread over several files.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.words import TOKEN_PATTERN, normalize_word_value, tokens
from tallyframe.plans.words import incident_reports, normalize_column, unique_reports
from tallyframe.session import scratch_path

INDEX_SCHEMA = "word string, report_id long, occurrences int, positions array<int>, bucket int"

#: Partitions of a stored index. Lookups must use the number that the index was written with.
BUCKETS = 64


def incident_word_index(reports: DataFrame) -> DataFrame:
    """``word, report_id, occurrences, positions`` of every normalised word in every distinct report.

    Positions count all tokens of the summary from 1, also those that give no word. Equal tokens of a report are
    gathered before their words are looked up.
    """
    found = unique_reports(reports).where("summary is not null").select("report_id", F.posexplode(tokens(F.col("summary"))).alias("at", "word"))
    per_token = found.groupBy("report_id", "word").agg(F.collect_list(F.col("at") + 1).alias("places"))
    words = normalize_column(per_token).groupBy("word", "report_id").agg(F.array_sort(F.flatten(F.collect_list("places"))).alias("positions"))
    return words.select("word", "report_id", F.size("positions").alias("occurrences"), "positions")


def _bucket(word: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int")


def write_word_index(index: DataFrame, path: str, buckets: int = BUCKETS) -> None:
    rows = index.withColumn("bucket", _bucket(F.col("word"), buckets))
    ordered = rows.repartitionByRange("bucket", "word", "report_id").sortWithinPartitions("bucket", "word", "report_id")
    ordered.write.partitionBy("bucket").parquet(path)


def read_word_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(path).drop("bucket")


def find_word(spark: SparkSession, path: str, word: str, buckets: int = BUCKETS) -> DataFrame:
    """The index rows of one word; case, Unicode form and outer punctuation don't matter."""
    word = F.lit(normalize_word_value(word))
    return spark.read.schema(INDEX_SCHEMA).parquet(path).where((F.col("bucket") == _bucket(word, buckets)) & (F.col("word") == word)).drop("bucket")


def find_phrase(spark: SparkSession, path: str, phrase: str, buckets: int = BUCKETS) -> DataFrame:
    """``report_id, positions``: the reports that hold the words of ``phrase`` in a row, and where the phrase starts.

    Where the phrase has a token that gives no word, such as a dash, any token may stand.
    """
    words = [(at, word) for at, token in enumerate(re.findall(TOKEN_PATTERN, phrase)) if (word := normalize_word_value(token))]
    if not words:
        raise ValueError(f"no word in {phrase!r}")
    starts = [find_word(spark, path, word, buckets).select("report_id", F.explode("positions").alias("at")).withColumn("at", F.col("at") - at) for at, word in words]
    whole = reduce(DataFrame.unionAll, starts).where("at > 0").groupBy("report_id", "at").agg(F.count(F.lit(1)).alias("words")).where(F.col("words") == len(words))
    return whole.groupBy("report_id").agg(F.array_sort(F.collect_list("at")).alias("positions"))


def incident_word_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    path = scratch_path(spark, "word_index")
    write_word_index(incident_word_index(incident_reports(spark, data_dir)), path)
    return read_word_index(spark, path)
