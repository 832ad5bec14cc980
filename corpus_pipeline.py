"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, data_dir) and returns the documents it keeps; the
last returns pieces of training sequences. What a stage returns is written as
Parquet and read again by the next, so a lost executor never repeats more than
one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.decontamination import find_leaks
from tallyframe.llm.language_id import UNDETERMINED, identify, train
from tallyframe.llm.packing import pack
from tallyframe.llm.repeats import remove_repeats
from tallyframe.llm.simhash import near_duplicates
from tallyframe.llm.staging import stored
from tallyframe.session import scratch_path
from tallyframe.sources.tables import read_table


BATCH_BYTES = 2 << 20


def _short_batches(spark: SparkSession) -> None:
    """Have Spark hand texts to Python 2 MB at a time, unless the session sets a limit of its own.

    By default a batch holds 10,000 rows however long they are, several times over in the JVM and in Python.
    """
    limit = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(limit, None) is None:
        spark.conf.set(limit, BATCH_BYTES)


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents in a known language, and fill in a missing language.

    Where no document teaches a language, every document that has a letter is kept as it is.
    """
    _short_batches(spark)
    trees = train(docs)
    if trees is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    judged = identify(docs, trees).where(F.col("lang_pred") != UNDETERMINED)
    return judged.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: one with the smallest id, or any if none has an id.

    Rows are numbered and stored first, so that rows with equal or missing ids are told apart.
    """
    _short_batches(spark)
    rows = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    order = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.col("_row").alias("row"))
    groups = near_duplicates(rows.select(order.alias("doc_id"), "text"), shingle_words=4, max_bits=4)
    kept = groups.where("doc_id.row = component_id.row").select(F.col("doc_id.row").alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut strings of 200 bytes and more that occur more than once; documents of which nothing is left go.

    Characters that a cut splits are dropped.
    """
    _short_batches(spark)
    cut = remove_repeats(docs, length=200)
    whole = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("\ufffd"), F.lit(""))
    cut = cut.withColumn("text", F.when(F.col("n_removed") == 0, F.col("kept").cast("string")).otherwise(whole))
    return cut.where(r"text rlike '\\S'").withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    _short_batches(spark)
    found = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return found.where(F.size("leaks") == 0).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into sequences of 2,048 tokens."""
    _short_batches(spark)
    return pack(docs.select("doc_id", "text"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), capacity=2048, end_id=1)


STAGES = [
    ("language", known_language),
    ("near duplicates", one_of_near_duplicates),
    ("repeated passages", without_repeats),
    ("benchmark passages", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs, path = read_table(spark, data_dir, "documents"), scratch_path(spark, "pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
