"""Recurring themes of incident narratives, by latent Dirichlet allocation.

A theme is a set of words that occur in the same reports more often than chance would have it. Words that stand in
very many reports carry no theme, and words of a single report can't recur; neither takes part. Everything else does:
whole summaries of all distinct reports.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.topics import Topics, learn, shares
from tallyframe.plans.words import incident_reports, report_words
from tallyframe.session import freeze, scratch_path, store

#: Words in more than this share of the reports carry no theme.
COMMON = 0.5

#: A theme must make up this share of a report to be named for it; a report's largest one always is.
LEAST_SHARE = 0.2


def report_terms(reports: DataFrame) -> DataFrame:
    """``report_id, terms``: the normalised words of each distinct report, as often as they occur in it."""
    repeated = F.array_repeat("word", F.col("occurrences").cast("int"))
    return report_words(reports).groupBy("report_id").agg(F.flatten(F.collect_list(repeated)).alias("terms"))


@dataclass(frozen=True)
class TopicModel:
    """Themes over a vocabulary; describes reports that it was not learned from, too."""

    vocabulary: list[str]
    topics: Topics

    def save(self, spark: SparkSession, path: str) -> None:
        """Write a table ``position, word, weights``; the row without a word holds the themes' prior."""
        rows = np.concatenate([self.topics.weights, self.topics.prior[None]])
        ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
        columns = [pa.array(range(len(rows))), pa.array([*self.vocabulary, None], pa.string()), pa.ListArray.from_arrays(ends, rows.ravel())]
        spark.createDataFrame(pa.table(columns, ["position", "word", "weights"])).write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> TopicModel:
        rows = spark.read.parquet(path).toArrow().sort_by("position")
        weights = rows["weights"].combine_chunks().flatten().to_numpy().reshape(rows.num_rows, -1)
        return TopicModel(rows["word"].to_pylist()[:-1], Topics(weights[:-1], weights[-1]))


def count_words(terms: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``report_id, words, counts``: places in the vocabulary, and occurrences. Reports without such words have no row."""
    counted = CountVectorizerModel.from_vocabulary(vocabulary, inputCol="terms", outputCol="counts").transform(terms)
    sparse = F.unwrap_udt("counts")
    return counted.select("report_id", sparse["indices"].alias("words"), sparse["values"].alias("counts")).where(F.size("words") > 0)


def learn_topics(terms: DataFrame, topics: int = 12, vocabulary: int = 1 << 18, seed: int = 5) -> TopicModel:
    """Learn ``topics`` themes over the ``vocabulary`` most frequent words that stand in two reports or more."""
    words = CountVectorizer(inputCol="terms", outputCol="counts", minDF=2, maxDF=COMMON, vocabSize=vocabulary).fit(terms).vocabulary
    # Counts are small but take long to learn from, so every core gets some.
    spread = count_words(terms, words).repartition(terms.sparkSession.sparkContext.defaultParallelism, "report_id")
    return TopicModel(words, learn(store(spread, "word_counts"), len(words), topics, steps=40, share=0.2, seed=seed))


def topic_words(spark: SparkSession, model: TopicModel, words: int = 8) -> DataFrame:
    """``topic, words``: what each theme is about, its most telling words first."""
    best = np.argsort(-model.topics.weights, axis=0, kind="stable")[:words].T.tolist()
    return spark.createDataFrame([(topic, [model.vocabulary[i] for i in places]) for topic, places in enumerate(best)], "topic int, words array<string>")


def describe_reports(terms: DataFrame, model: TopicModel) -> DataFrame:
    """``report_id, topic, share, words``: the themes of ``model`` that each report is about."""
    found = shares(count_words(terms, model.vocabulary), model.topics, "report_id")
    named = found.select("report_id", F.array_max("shares").alias("most"), F.posexplode("shares").alias("topic", "share"))
    named = named.where((F.col("share") >= LEAST_SHARE) | (F.col("share") == F.col("most"))).drop("most")
    return named.join(F.broadcast(topic_words(terms.sparkSession, model)), "topic").select("report_id", "topic", "share", "words")


def incident_topics(reports: DataFrame, topics: int = 12, model_path: str | None = None) -> DataFrame:
    """``report_id, topic, share, words``: the themes that each report is about.

    Reports without any word that can carry a theme have no row. With ``model_path``, the model is saved there to
    describe later reports.
    """
    terms = freeze(report_terms(reports))
    if terms.isEmpty():
        return terms.selectExpr("report_id", "0 topic", "0D share", "terms words")
    model = learn_topics(terms, topics)
    if model_path:
        model.save(terms.sparkSession, model_path)
    return describe_reports(terms, model)


def incident_topics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return incident_topics(incident_reports(spark, data_dir), model_path=scratch_path(spark, "topics"))
