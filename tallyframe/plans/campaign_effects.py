"""What raises the chance of a subscription, other things being equal.

A penalised logistic regression gives each value of a text factor, and the two call counts, an effect on the log-odds.
Calls that agree in all factors are counted first, so fitting works on distinct combinations and not on calls.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.plans.campaign import calls
from tallyframe.session import freeze

TEXT_FACTORS = ["contact", "month", "day_of_week", "poutcome", "default_status"]
COUNT_FACTORS = ["campaign", "previous"]

#: Weight of the squared effects against the mean log loss.
PENALTY = 0.0001


def _standardized(combinations: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``z_<column>``: distance from the mean in population standard deviations over all calls; 0 if constant."""
    n = F.sum("calls")
    mean = {c: F.sum(F.col(c) * F.col("calls")) / n for c in columns}
    means = combinations.agg(*[mean[c].alias(c) for c in columns]).first()
    spread = {c: F.sqrt(F.sum((F.col(c) - means[c]) ** 2 * F.col("calls")) / n) for c in columns}
    spreads = combinations.agg(*[spread[c].alias(c) for c in columns]).first()
    return combinations.withColumns({f"z_{c}": (F.col(c) - means[c]) / (spreads[c] or 1.0) for c in columns})


def campaign_adjusted_effects(calls: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """``factor, value, calls, effect``: effects on the log-odds of subscribing, and how many calls hold each value.

    ``value`` is NULL for the call counts, whose effect is that of one standard deviation. The effects minimise the mean
    log loss plus ``penalty`` times their squares; those of a text factor add up to 0. No rows if all calls end alike.
    """
    spark = calls.sparkSession
    combinations = freeze(calls.groupBy(*TEXT_FACTORS, *COUNT_FACTORS, "subscribed").agg(F.count(F.lit(1)).alias("calls")))
    factor = lambda name, value: F.struct(F.lit(name).alias("factor"), value.cast("string").alias("value"))
    held = F.array(*[factor(c, F.col(c)) for c in TEXT_FACTORS], *[factor(c, F.lit(None)) for c in COUNT_FACTORS])
    counts = combinations.select(F.inline(held), "calls").groupBy("factor", "value").agg(F.sum("calls").cast("long").alias("calls"))
    if combinations.select("subscribed").distinct().count() < 2:
        return counts.select("*", F.lit(0.0).alias("effect")).limit(0)

    # The encoder takes no empty names, so each value gets a first character.
    named = {f"{c}_named": F.concat(F.lit("="), c) for c in TEXT_FACTORS}
    indexed = [f"{c}_index" for c in TEXT_FACTORS]
    vectors = [f"{c}_vector" for c in TEXT_FACTORS]
    # Spark halves the penalty of the squares.
    fit = LogisticRegression(labelCol="subscribed", weightCol="calls", regParam=2 * penalty, elasticNetParam=0.0, standardization=False, maxIter=5000, tol=1e-14)
    model = Pipeline(stages=[
        StringIndexer(inputCols=list(named), outputCols=indexed),
        OneHotEncoder(inputCols=indexed, outputCols=vectors, dropLast=False),
        VectorAssembler(inputCols=[*vectors, *[f"z_{c}" for c in COUNT_FACTORS]], outputCol="features"),
        fit,
    ]).fit(_standardized(combinations, COUNT_FACTORS).withColumns(named))

    found = list(map(float, model.stages[-1].coefficients))
    effects = []
    for name, values in zip(TEXT_FACTORS, model.stages[0].labelsArray):
        own, found = found[: len(values)], found[len(values) :]
        # A shift of a whole factor only moves the intercept, so the least squares are those around 0.
        shift = sum(own) / len(own)
        effects += [(name, value[1:], effect - shift) for value, effect in zip(values, own)]
    effects += [(name, None, effect) for name, effect in zip(COUNT_FACTORS, found)]
    effects = spark.createDataFrame(effects, "factor string, value string, effect double")
    same = reduce(lambda a, b: a & b, [counts[c].eqNullSafe(effects[c]) for c in ("factor", "value")])
    return counts.join(effects, same).select(counts["factor"], counts["value"], "calls", "effect")


def campaign_adjusted_effects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return campaign_adjusted_effects(calls(spark, data_dir))
