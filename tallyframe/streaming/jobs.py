"""Structured Streaming versions of the incremental jobs.

Every job reads a folder of files as a stream (``readStream`` with an
explicit schema), keeps its progress and state in a checkpoint location,
and publishes its result table after each micro-batch with
``foreachBatch``. A restart with the same checkpoint resumes after the last
committed batch: no file is lost or read twice, and a replayed batch
rewrites the same output.

Jobs over landed sales files follow corrections: a file may be delivered again,
and each of its lines then counts as the latest delivery has it. They keep the
winning version of every line under the checkpoint location, in folders by file
bucket, and work on the lines that a batch changes. Totals are carried from
batch to batch, so a batch costs what it brings and not what came before.

The other aggregating jobs keep one state row per result key (month, word, hour
and file). Small results are republished whole after each batch (``complete``
mode); the word count, whose vocabulary can be large, writes only the changed
words (``update`` mode).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

from tallyframe.functions.words import tokens
from tallyframe.operators.grouped import top_by_group
from tallyframe.sources.campaign import strict_duration_lines
from tallyframe.sources.landing import (
    LANDING_SCHEMA,
    LOADED_COLUMNS,
    QUARANTINE_COLUMNS,
    classify_lines,
    latest_delivery,
)
from tallyframe.sources.tables import read_if_present

CAMPAIGN_SCHEMA = StructType(
    [StructField("file_name", StringType()), StructField("line_no", LongType()), StructField("line", StringType())]
)

INCIDENT_SCHEMA = StructType(
    [
        StructField("report_id", LongType()),
        StructField("occurred_on", StringType()),
        StructField("occurred_time", StringType()),
        StructField("location", StringType()),
        StructField("operator", StringType()),
        StructField("flight_no", StringType()),
        StructField("aircraft_type", StringType()),
        StructField("registration", StringType()),
        StructField("aboard", IntegerType()),
        StructField("fatalities", IntegerType()),
        StructField("ground", IntegerType()),
        StructField("summary", StringType()),
    ]
)


def file_stream(spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files arriving in ``path``, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _run(
    stream: DataFrame,
    mode: str,
    checkpoint: str,
    publish: Callable[[DataFrame, int], None],
    once: bool,
) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def _replace(path: str, shape: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
    def publish(batch: DataFrame, batch_id: int) -> None:
        out = shape(batch) if shape else batch
        out.write.mode("overwrite").parquet(path)

    return publish


# Landing ingest ------------------------------------------------------------------


# Stored lines are bucketed by a hash of their file name, so checking a
# batch against earlier batches reads only the buckets of its own files.
FILE_BUCKETS = 64

CHANGES_SCHEMA = StructType(
    [
        *LANDING_SCHEMA.fields,
        StructField("replaces", BooleanType()),
        StructField("old_line", StringType()),
        StructField("batch_id", LongType()),
        StructField("file_bucket", IntegerType()),
    ]
)


def _same_line(left: DataFrame, right: DataFrame) -> Column:
    return left["file_name"].eqNullSafe(right["file_name"]) & left["line_no"].eqNullSafe(right["line_no"])


def line_changes(batch: DataFrame, batch_id: int, path: str) -> DataFrame:
    """The landed lines whose latest delivery is in this batch, with the line that each replaces.

    ``path`` keeps them for later batches, in a ``batch_id=<n>`` folder that a
    replayed batch writes again. A copy that is no later than what is stored
    changes nothing. ``replaces`` tells a new line from one that had an earlier
    version, ``old_line``.
    """
    spark = batch.sparkSession
    bucket = F.pmod(F.xxhash64("file_name"), F.lit(FILE_BUCKETS)).cast("int")
    lines = latest_delivery(batch).withColumn("file_bucket", bucket)
    stored = read_if_present(spark, path, CHANGES_SCHEMA)
    if stored is None:
        lines = lines.withColumns({"replaces": F.lit(False), "old_line": F.lit(None).cast("string")})
    else:
        buckets = [r[0] for r in batch.select(bucket.alias("b")).distinct().collect()]
        earlier = stored.where((F.col("batch_id") < batch_id) & F.col("file_bucket").isin(buckets))
        known = latest_delivery(earlier).withColumn("found", F.lit(True))
        version = lambda df: F.struct(df["arrived_at"], df["line"])
        lines = (
            lines.join(known, _same_line(lines, known), "left")
            .where(known["found"].isNull() | (version(lines) > version(known)))
            .select(*[lines[c] for c in lines.columns], known["found"].isNotNull().alias("replaces"), known["line"].alias("old_line"))
        )
    folder = f"{path}/batch_id={batch_id}"
    lines.hint("rebalance", "file_bucket").write.mode("overwrite").partitionBy("file_bucket").parquet(folder)
    return spark.read.schema(CHANGES_SCHEMA).option("basePath", path).parquet(folder)


def ingest_batch(batch: DataFrame, batch_id: int, table_path: str, quarantine_path: str, lines_path: str) -> None:
    """Load one micro-batch of landed lines into the table and the quarantine.

    Each gets a ``batch_id=<n>`` folder of its own, replaced if the batch is
    replayed. A line that replaces an earlier version is written to both, with
    its fields NULL where it does not belong, so that readers drop the earlier
    version. Read either with :func:`read_ingested`.
    """
    parsed = classify_lines(line_changes(batch, batch_id, lines_path))
    data = ~F.coalesce("is_header", F.lit(False))
    for path, mark, columns in ((table_path, "country", LOADED_COLUMNS), (quarantine_path, "reason", QUARANTINE_COLUMNS)):
        rows = parsed.withColumn(mark, F.when(data, F.col(mark))).where(F.col(mark).isNotNull() | F.col("replaces"))
        rows.select(*columns, "replaces").write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def start_landing_ingest(
    spark: SparkSession,
    source: str,
    table_path: str,
    quarantine_path: str,
    checkpoint: str,
    once: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Load landed sales files continuously into a typed table and a quarantine."""
    stream = file_stream(spark, source, LANDING_SCHEMA, max_files_per_trigger)

    def publish(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, table_path, quarantine_path, f"{checkpoint}/lines")

    return _run(stream, "append", checkpoint, publish, once)


def read_ingested(spark: SparkSession, path: str, columns: list[str] = LOADED_COLUMNS) -> DataFrame:
    """The ingested table, or with ``QUARANTINE_COLUMNS`` the quarantine, without replaced lines."""
    stored = spark.read.parquet(path)
    later = stored.where("replaces").select("file_name", "line_no", F.col("batch_id").alias("later"))
    current = stored.join(later, _same_line(stored, later) & (later["later"] > stored["batch_id"]), "left_anti")
    return current.where(F.col("reason" if "reason" in columns else "country").isNotNull()).select(*columns)


# Running totals of landed sales ------------------------------------------------------

SUMS = {
    "lines": "long",
    "revenues": "long",
    "revenue": "decimal(28,2)",
    "priced": "long",
    "priced_revenue": "decimal(28,2)",
    "priced_quantity": "decimal(38,12)",
    "quantity_rest": "double",
}


def _changed_sums(changes: DataFrame, keys: list[str]) -> DataFrame:
    """What a batch's lines add to each key's sums, less what the lines they replace had added."""
    old = changes.where("replaces").select(F.col("old_line").alias("line"), F.lit(-1).alias("sign"))
    lines = classify_lines(changes.select("line", F.lit(1).alias("sign")).union(old))
    lines = lines.where(~F.col("is_header") & F.col("country").isNotNull())
    signed = lambda value, where: F.sum(F.when(where, F.when(F.col("sign") > 0, value).otherwise(-value)))
    revenue, quantity, one = F.col("revenue"), F.col("quantity"), F.lit(1)
    both = revenue.isNotNull() & quantity.isNotNull()
    # Corrections take off what was added, so quantities are summed exactly; only what no decimal holds is left to a double.
    exact = F.coalesce(quantity.try_cast("decimal(26,12)"), F.lit(0).cast("decimal(26,12)"))
    return lines.groupBy(*keys).agg(
        F.sum("sign").alias("lines"),
        signed(one, revenue.isNotNull()).alias("revenues"),
        signed(revenue, revenue.isNotNull()).alias("revenue"),
        signed(one, both).alias("priced"),
        signed(revenue, both).alias("priced_revenue"),
        signed(exact, both).alias("priced_quantity"),
        signed(quantity - exact.cast("double"), both).alias("quantity_rest"),
    )


def _run_totals(stream: DataFrame, keys: list[str], result_path: str, checkpoint: str, shape, once: bool) -> StreamingQuery:
    """Carry the sums per key from batch to batch and publish ``shape`` of them after each."""
    spark, path = stream.sparkSession, f"{checkpoint}/totals"
    schema = ", ".join(f"{name} {kind}" for name, kind in (dict.fromkeys(keys, "string") | SUMS | {"batch_id": "long"}).items())

    def publish(batch: DataFrame, batch_id: int) -> None:
        sums = _changed_sums(line_changes(batch, batch_id, f"{checkpoint}/lines"), keys)
        stored = read_if_present(spark, path, schema)
        if stored is not None:
            last = stored.where(F.col("batch_id") < batch_id).agg(F.max("batch_id")).first()[0]
            sums = sums.union(stored.where(F.col("batch_id") == last).drop("batch_id")) if last is not None else sums
        totals = sums.groupBy(*keys).agg(*[F.sum(n).cast(t).alias(n) for n, t in SUMS.items()]).where("lines > 0")
        totals.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
        shape(spark.read.parquet(f"{path}/batch_id={batch_id}")).write.mode("overwrite").parquet(result_path)

    return _run(stream, "append", checkpoint, publish, once)


def start_revenue_by_country(spark, source, result_path, checkpoint, once=True, max_files_per_trigger=None):
    """Running exact revenue per country; a redelivered file counts once, as delivered last."""

    def shape(totals: DataFrame) -> DataFrame:
        return totals.where("revenues > 0").select("country", F.col("revenue").alias("total_revenue"))

    return _run_totals(file_stream(spark, source, LANDING_SCHEMA, max_files_per_trigger), ["country"], result_path, checkpoint, shape, once)


def _prices(totals: DataFrame) -> DataFrame:
    price = F.try_divide(F.col("priced_revenue").cast("double"), F.col("priced_quantity").cast("double") + F.col("quantity_rest"))
    return totals.select("country", "product", F.when(F.col("priced") > 0, price).alias("avg_price"))


def start_avg_price_by_country_product(spark, source, result_path, checkpoint, once=True, max_files_per_trigger=None):
    """Running quantity-weighted average price per country and product."""
    stream = file_stream(spark, source, LANDING_SCHEMA, max_files_per_trigger)
    return _run_totals(stream, ["country", "product"], result_path, checkpoint, _prices, once)


def start_priciest_market(spark, source, result_path, checkpoint, once=True, max_files_per_trigger=None):
    """Keep the priciest country per product current."""

    def shape(totals: DataFrame) -> DataFrame:
        return top_by_group(_prices(totals), ["product"], "avg_price", "country").select("product", "country", "avg_price")

    stream = file_stream(spark, source, LANDING_SCHEMA, max_files_per_trigger)
    return _run_totals(stream, ["country", "product"], result_path, checkpoint, shape, once)


# Streaming aggregates -----------------------------------------------------------------


def start_campaign_duration_range(spark, source, result_path, checkpoint, once=True, max_files_per_trigger=None):
    """Per exported month, the least and greatest duration so far."""
    lines = strict_duration_lines(file_stream(spark, source, CAMPAIGN_SCHEMA, max_files_per_trigger))
    ranges = lines.where(F.col("reason").isNull()).groupBy("month").agg(
        F.min("duration").alias("min_duration"), F.max("duration").alias("max_duration")
    )
    return _run(ranges, "complete", checkpoint, _replace(result_path), once)


def start_word_frequencies(spark, source, result_path, checkpoint, once=True, max_files_per_trigger=None):
    """Running token frequencies of incident narratives (repeated rows count again).

    Runs in ``update`` mode: each batch writes only the words whose count
    changed, as a ``batch_id=<n>`` folder of ``result_path`` (replaced if the
    batch is replayed), so a batch costs what it changed, not the whole
    vocabulary. Read the current counts with :func:`read_word_frequencies`.
    """
    reports = file_stream(spark, source, INCIDENT_SCHEMA, max_files_per_trigger)
    words = reports.where(F.col("summary").isNotNull()).select(F.explode(tokens(F.col("summary"))).alias("word"))
    counts = words.groupBy("word").agg(F.count(F.lit(1)).alias("word_count"))

    def publish(changed: DataFrame, batch_id: int) -> None:
        changed.write.mode("overwrite").parquet(f"{result_path}/batch_id={batch_id}")

    return _run(counts, "update", checkpoint, publish, once)


def read_word_frequencies(spark: SparkSession, result_path: str) -> DataFrame:
    """Current counts from the change log: counts only grow, so the latest is the largest."""
    return spark.read.parquet(result_path).groupBy("word").agg(F.max("word_count").alias("word_count"))


def start_landing_volume_by_hour(spark, source, result_path, checkpoint, once=True, max_files_per_trigger=None):
    """Landed lines and distinct files per arrival hour, over all traffic.

    Streaming aggregations cannot count distinct values, so the state keeps
    lines per (hour, file) and each batch rolls that up to hours.
    """
    stream = file_stream(spark, source, LANDING_SCHEMA, max_files_per_trigger)
    per_file = stream.groupBy(F.window("arrived_at", "1 hour").start.alias("window_start"), "file_name").agg(
        F.count(F.lit(1)).alias("lines")
    )

    def shape(state: DataFrame) -> DataFrame:
        return state.groupBy("window_start").agg(
            F.sum("lines").cast("long").alias("lines"), F.count(F.lit(1)).alias("files")
        )

    return _run(per_file, "complete", checkpoint, _replace(result_path, shape), once)


__all__ = [
    "CAMPAIGN_SCHEMA",
    "INCIDENT_SCHEMA",
    "file_stream",
    "ingest_batch",
    "line_changes",
    "read_ingested",
    "read_word_frequencies",
    "start_avg_price_by_country_product",
    "start_campaign_duration_range",
    "start_landing_ingest",
    "start_landing_volume_by_hour",
    "start_priciest_market",
    "start_revenue_by_country",
    "start_word_frequencies",
]
