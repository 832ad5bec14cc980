"""Learning from campaign calls with Spark ML.

* :func:`campaign_segments` clusters calls into behaviour segments with
  k-means over standardised duration, call count and prior contacts, and
  finishes with Lloyd steps until the assignment is a fixed point (every
  centre is the mean of its calls and every call sits at its nearest centre).
* :func:`campaign_subscription_model` fits a logistic regression on the
  training calls and scores held-out calls with a subscription probability;
  the fitted pipeline is saved for later scoring.

Both run distributed: features are assembled by Spark, training passes are
Spark jobs, and only the k centres (a few numbers) visit the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.session import freeze

SEGMENT_FEATURES = ["duration", "campaign", "previous"]
CATEGORICAL = ["contact", "month", "day_of_week", "poutcome", "default_status"]
NUMERIC = ["duration", "campaign", "pdays", "previous"]


def standardize(calls: DataFrame, features: list[str]) -> DataFrame:
    """Add ``z_<f>`` = (f - mean) / population std over all rows (0 when constant).

    The means and deviations are one aggregation; only those 2 x len(features)
    numbers come back to the driver.
    """
    stats = calls.agg(
        *[F.avg(f).alias(f"m_{f}") for f in features], *[F.stddev_pop(f).alias(f"s_{f}") for f in features]
    ).first()
    out = calls
    for f in features:
        mean, sd = stats[f"m_{f}"], stats[f"s_{f}"]
        z = (F.col(f) - F.lit(mean)) / F.lit(sd) if sd else F.lit(0.0)
        out = out.withColumn(f"z_{f}", z.cast("double"))
    return out


def _distance(z: list[str], centre: list[float]) -> Column:
    return reduce(lambda a, b: a + b, [(F.col(c) - F.lit(v)) ** 2 for c, v in zip(z, centre)])


def _nearest(z: list[str], centres: list[list[float]]) -> Column:
    dists = [_distance(z, centre) for centre in centres]
    best = F.lit(0)
    best_d = dists[0]
    for i, d in enumerate(dists[1:], start=1):
        best = F.when(d < best_d, F.lit(i)).otherwise(best)
        best_d = F.least(best_d, d)
    return best


def campaign_segments(calls: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Assign every call to one of ``k`` k-means segments; ``call_id, segment``.

    No segment stays empty while there are ``k`` different calls: it starts again at the call farthest from its centre.
    """
    z = [f"z_{f}" for f in SEGMENT_FEATURES]
    data = freeze(standardize(calls.select("call_id", *SEGMENT_FEATURES), SEGMENT_FEATURES).select("call_id", *z))
    if data.isEmpty():
        return data.select("call_id", F.lit(0).alias("segment"))
    vec = VectorAssembler(inputCols=z, outputCol="features").transform(data)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.0, featuresCol="features").fit(vec)
    centres = _settled(data, z, [list(map(float, c)) for c in model.clusterCenters()], k)
    return data.select("call_id", _nearest(z, centres).cast("int").alias("segment"))


def _settled(data: DataFrame, z: list[str], centres: list[list[float]], k: int) -> list[list[float]]:
    """Centres whose means leave every call in its segment.

    Each step is one aggregation. Means depend in their last digits on the order in which rows arrive, so equal
    centres are not waited for.
    """
    before = None
    while True:
        segment = _nearest(z, centres)
        moved = F.lit(True) if before is None else segment != _nearest(z, before)
        found = data.groupBy(segment.alias("segment")).agg(F.count_if(moved).alias("moved"), *[F.avg(c).alias(c) for c in z])
        found = found.orderBy("segment").collect()
        if not any(r.moved for r in found):
            return centres
        means = [[float(r[c]) for c in z] for r in found]
        before = centres if len(means) == len(centres) == k else None
        while len(means) < k:
            distance = F.array_min(F.array(*[_distance(z, mean) for mean in means]))
            farthest = data.select(distance.alias("distance"), *z).orderBy(F.desc("distance"), *z).first()
            if not farthest.distance:  # there are fewer different calls than segments
                return means
            means.append([float(farthest[c]) for c in z])
        centres = means


def subscription_pipeline() -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}_idx" for c in CATEGORICAL], outputCols=[f"{c}_vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}_vec" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.0, standardization=True)
    return Pipeline(stages=[*indexers, encoder, assembler, lr])


def holdout_split(calls: DataFrame, folds: int = 5) -> tuple[DataFrame, DataFrame]:
    """Training calls (``call_id % folds != 0``) and held-out calls (``== 0``)."""
    test = F.pmod(F.col("call_id"), F.lit(folds)) == 0
    return calls.where(~test), calls.where(test)


def campaign_subscription_model(calls: DataFrame, model_path: str | None = None) -> DataFrame:
    """Score held-out calls with the probability of subscribing.

    Returns ``call_id, score``. When ``model_path`` is given the fitted
    pipeline is saved there (overwriting) for later scoring with
    :func:`score_calls`.
    """
    labelled = calls.withColumn("label", F.col("subscribed").cast("double"))
    train, test = holdout_split(labelled)
    model = subscription_pipeline().fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    return score_with(model, test)


def score_with(model: PipelineModel, calls: DataFrame) -> DataFrame:
    scored = model.transform(calls)
    return scored.select("call_id", vector_to_array("probability")[1].alias("score"))


def score_calls(model_path: str, calls: DataFrame) -> DataFrame:
    """Score calls with a pipeline saved by :func:`campaign_subscription_model`."""
    return score_with(PipelineModel.load(model_path), calls)


def campaign_segments_job(spark, data_dir):
    from tallyframe.plans.campaign import calls

    return campaign_segments(calls(spark, data_dir))


def campaign_subscription_model_job(spark, data_dir):
    from tallyframe.plans.campaign import calls
    from tallyframe.session import scratch_path

    return campaign_subscription_model(calls(spark, data_dir), scratch_path(spark, "subscription_model"))
