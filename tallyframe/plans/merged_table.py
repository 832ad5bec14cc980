"""The merged sales table in storage: deliveries are merged into it run by run, with a journal.

Below the table's folder lie

* ``base``: the sales rows it started from, by quarter;
* ``landed``: the landed lines that each run brought, one folder per run;
* ``changes``: the sales that each run changed, as they are after it, one folder per run;
* ``journal``: one row per finished run.

The table's row of a sales key is the one of the last run that changed it, else that of ``base``. So a run writes as much
as it changes, however large the table is, and readers see a run only when the journal has it.

A landed line may be delivered again with other content, so a run can also take a sale away: the next best version of
its sales key returns, or the key goes. The rows of a run are worked out from ``base`` and ``landed`` alone, and the
journal is written last. A run that was stopped anywhere is therefore simply run again, with the same table and the
same journal.
"""

from __future__ import annotations

import datetime
import functools

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from tallyframe.operators.grouped import latest_per_key
from tallyframe.plans.current_sales import current_sales, retail_sales
from tallyframe.plans.landing_table import MERGED_COLUMNS, MERGED_SCHEMA, landing_candidates, table_candidates
from tallyframe.session import freeze, scratch_path
from tallyframe.sources.landing import classify_lines
from tallyframe.sources.tables import SALES_KEY, read_if_present, read_table

JOURNAL_SCHEMA = (
    "run long, run_month date, landed_lines long, inserted long, updated long, removed long, table_rows long"
)
STORED_SCHEMA = StructType([*MERGED_SCHEMA, StructField("quarter_key", StringType())])
LANDED_SCHEMA = StructType([*STORED_SCHEMA, StructField("loaded", BooleanType()), StructField("run", LongType())])
CHANGES_SCHEMA = StructType([*MERGED_SCHEMA, StructField("run", LongType())])

#: The columns that make a merged sale another one; its version and origin do not.
MEASURES = ["product_line", "product_type", "year", "revenue", "quantity", "gross_margin"]


def _quarter_key() -> Column:
    """A partition value that tells an empty quarter from a missing one, which Spark would store together."""
    return F.coalesce(F.concat(F.lit("is "), "quarter"), F.lit("null"))


def _journal(spark: SparkSession, table_path: str) -> DataFrame | None:
    return read_if_present(spark, f"{table_path}/journal", JOURNAL_SCHEMA)


def _write_journal(spark: SparkSession, table_path: str, row: tuple) -> None:
    values = (F.lit(value).cast(kind).alias(name) for value, (name, kind) in zip(row, map(str.split, JOURNAL_SCHEMA.split(", "))))
    spark.range(0, 1, 1, 1).select(*values).write.mode("append").parquet(f"{table_path}/journal")


def create_merged_table(current: DataFrame, table_path: str) -> None:
    """Start the merged sales table at ``table_path`` from current sales rows; nothing may be there yet."""
    spark = current.sparkSession
    if _journal(spark, table_path) is not None:
        raise ValueError(f"there is a merged table already: {table_path}")
    rows = table_candidates(current).withColumn("quarter_key", _quarter_key())
    rows.write.mode("overwrite").partitionBy("quarter_key").parquet(f"{table_path}/base")
    count = _base(spark, table_path).count()
    _write_journal(spark, table_path, (0, None, 0, count, 0, 0, count))


def _base(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.schema(STORED_SCHEMA).parquet(f"{table_path}/base")


def _last_run(spark: SparkSession, table_path: str) -> Row:
    return _journal(spark, table_path).orderBy(F.desc("run")).first()


def read_merged_table(spark: SparkSession, table_path: str) -> DataFrame:
    rows = _base(spark, table_path).select(*MERGED_COLUMNS, F.lit(0).cast("long").alias("run"))
    changes = read_if_present(spark, f"{table_path}/changes", CHANGES_SCHEMA)
    if changes is not None:
        rows = rows.unionByName(changes.where(F.col("run") <= _last_run(spark, table_path).run))
    return latest_per_key(rows, SALES_KEY, ["run"]).where("version_at is not null").select(*MERGED_COLUMNS)


def merge_journal(spark: SparkSession, table_path: str) -> DataFrame:
    """What each finished monthly run changed."""
    return _journal(spark, table_path).where("run_month is not null").drop("run")


def _delivered(raw: DataFrame) -> DataFrame:
    """The last delivery of every landed line in each ``month``, parsed. Lines that can't be loaded are not ``loaded``.

    All deliveries of a line are in one partition, so that they can be compared without another shuffle.
    """
    raw = raw.repartition("file_name", "line_no")
    lines = classify_lines(latest_per_key(raw, ["month", "file_name", "line_no"], ["arrived_at", "line"]))
    lines = landing_candidates(lines.withColumn("loaded", ~F.col("is_header") & F.col("country").isNotNull()), "loaded", "month")
    return lines.withColumn("quarter_key", F.when(F.col("loaded"), _quarter_key()))


def _store_by(rows: DataFrame, column: str, name: str) -> DataFrame:
    """``rows`` written once to the checkpoint folder, so that later steps read only the parts they need."""
    path = scratch_path(rows.sparkSession, name)
    rows.hint("rebalance", column).write.partitionBy(column).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _new_lines(lines: DataFrame, landed: DataFrame | None) -> DataFrame:
    """The lines that the delivery of each ``month`` changes, and for each that leaves a quarter a row there that is not loaded.

    A line that was already delivered at that time or later changes nothing. Lines that can't be loaded are noted too,
    without a quarter, because they replace earlier ones. Later months have later deliveries, so a line is compared with
    the one of the month before it, or with what is in ``landed`` if that came later.
    """
    of_line = ["file_name", "line_no"]
    state = F.struct("version_at", "loaded", "quarter_key")
    lines = lines.withColumn("known", F.lag(state).over(Window.partitionBy(*of_line).orderBy("month")))
    if landed is not None:
        stored = landed.join(lines.select("file_name").distinct(), "file_name", "left_semi").groupBy(*of_line).agg(F.max(state).alias("stored"))
        is_later = F.col("known.version_at") > F.col("stored.version_at")
        known = F.when(F.col("stored").isNull() | is_later, F.col("known")).otherwise(F.col("stored"))
        lines = lines.join(stored, of_line, "left").withColumn("known", known).drop("stored")
    newer = lines.where(F.col("known").isNull() | (F.col("version_at") > F.col("known.version_at")))
    has_left = F.col("known.loaded") & ~F.col("known.quarter_key").eqNullSafe(F.col("quarter_key"))
    here, left = F.struct("loaded", "quarter_key"), F.struct(F.lit(False).alias("loaded"), "known.quarter_key")
    places = F.when(has_left, F.array(here, left)).otherwise(F.array(here))
    return newer.select(*(c for c in lines.columns if c not in ("loaded", "quarter_key", "known")), F.inline(places))


def _named_sales(base: DataFrame, *lines: DataFrame | None) -> DataFrame:
    """The rows of ``base`` whose sales key landed lines name: only these can change.

    Keys are compared by a hash, so a few other rows may come along; they do no harm, as no line replaces them.
    """
    key = ["quarter_key", F.xxhash64(*SALES_KEY).alias("_key")]
    named = [part.where("loaded").select(*key) for part in lines if part is not None]
    return base.select("*", key[1]).join(functools.reduce(DataFrame.unionByName, named), ["quarter_key", "_key"], "left_semi").drop("_key")


def _changes(base: DataFrame, landed: DataFrame, run: int) -> DataFrame:
    """The sales keys of these quarters that the run changes, with the winning version ``before`` and ``after`` (NULL: none)."""
    version = F.struct("version_at", F.when(F.col("origin") == "landing", 1).otherwise(0).alias("rank"), "file_name", "line_no", "origin", "record_id", *MEASURES)
    line = F.struct("version_at", "loaded", version.alias("version"), *SALES_KEY)
    lines = landed.groupBy("quarter_key", "file_name", "line_no").agg(F.max(F.when(F.col("run") < run, line)).alias("before"), F.max(line).alias("after"))
    state = lambda name, was, now: F.struct(F.lit(was).alias("was"), F.lit(now).alias("now"), F.col(name).alias("line"))
    same = F.col("before").eqNullSafe(F.col("after"))
    states = F.when(same, F.array(state("after", True, True))).otherwise(F.array(state("before", True, False), state("after", False, True)))
    lines = lines.select("quarter_key", F.explode(states).alias("s")).where("s.line.loaded")
    versions = (F.when(F.col(f"s.{at}"), F.col("s.line.version")).alias(name) for at, name in (("was", "before"), ("now", "after")))
    lines = lines.select("quarter_key", *(f"s.line.{c}" for c in SALES_KEY), *versions)
    rows = base.select("quarter_key", *SALES_KEY, version.alias("before"), version.alias("after")).unionByName(lines)
    winners = rows.groupBy("quarter_key", *SALES_KEY).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    return winners.where(~F.col("before").eqNullSafe(F.col("after")))


def _merge(spark: SparkSession, table_path: str, last: Row, lines: DataFrame, arrived: int, base: DataFrame, month: datetime.date | None = None) -> Row:
    """Merge new lines into the stored table as the run after ``last``; ``base`` has at least the sales they name."""
    run, landed_path = last.run + 1, f"{table_path}/landed"
    lines.drop("month").sortWithinPartitions("quarter_key").write.mode("overwrite").parquet(f"{landed_path}/run={run}")

    landed = spark.read.schema(LANDED_SCHEMA).parquet(landed_path)
    quarters = [r[0] for r in landed.where((F.col("run") == run) & F.col("quarter_key").isNotNull()).select("quarter_key").distinct().collect()]
    of_quarters = F.col("quarter_key").isin(quarters)
    changes = freeze(_changes(base.where(of_quarters), landed.where(of_quarters & (F.col("run") <= run)), run))
    both = F.col("before").isNotNull() & F.col("after").isNotNull()
    measures = [F.struct(*(f"{state}.{c}" for c in MEASURES)) for state in ("before", "after")]
    inserted, updated, removed = changes.agg(
        F.count_if(F.col("before").isNull()), F.count_if(both & ~measures[0].eqNullSafe(measures[1])), F.count_if(F.col("after").isNull())
    ).first()
    changes.select(*SALES_KEY, "after.*").select(*MERGED_COLUMNS).write.mode("overwrite").parquet(f"{table_path}/changes/run={run}")
    done = Row(run=run, run_month=month, landed_lines=arrived, inserted=inserted, updated=updated, removed=removed, table_rows=last.table_rows + inserted - removed)
    _write_journal(spark, table_path, done)
    return done


def _merge_months(spark: SparkSession, table_path: str, raw: DataFrame, months: list[tuple[datetime.date | None, int]]) -> None:
    """Merge the landed lines of each ``month`` of ``raw`` as a run of its own; ``months`` has their distinct arrivals.

    What all runs need is worked out once: the parsed lines that change something, and the sales that they or earlier
    lines name.
    """
    last = _last_run(spark, table_path)
    landed = read_if_present(spark, f"{table_path}/landed", LANDED_SCHEMA)
    # The folder of a run that was stopped is written again, so only finished runs count as known.
    landed = landed and landed.where(F.col("run") <= last.run)
    lines = _store_by(_new_lines(_delivered(raw), landed), "month", "new_lines")
    base = _store_by(_named_sales(_base(spark, table_path), lines, landed), "quarter_key", "named_sales")
    for month, arrived in months:
        last = _merge(spark, table_path, last, lines.where(F.col("month").eqNullSafe(F.lit(month))), arrived, base, month)


def merge_into_table(spark: SparkSession, table_path: str, landing_raw: DataFrame) -> DataFrame:
    """Merge landed lines into the stored table and return it; merging the same lines again changes nothing."""
    arrived = landing_raw.select("file_name", "line_no", "arrived_at").distinct().count()
    _merge_months(spark, table_path, landing_raw.withColumn("month", F.lit(None).cast("date")), [(None, arrived)])
    return read_merged_table(spark, table_path)


def merge_by_month(spark: SparkSession, table_path: str, landing_raw: DataFrame) -> DataFrame:
    """Merge each calendar month (UTC) of landed lines that the journal lacks, in order of time; return the journal."""
    day = F.date_from_unix_date(F.floor(F.unix_micros("arrived_at") / 86_400_000_000).cast("int"))
    raw = landing_raw.withColumn("month", F.trunc(day, "month").cast("date"))
    arrivals = raw.select("month", "file_name", "line_no", "arrived_at").distinct().groupBy("month").count().orderBy("month").collect()
    done = {r.run_month for r in merge_journal(spark, table_path).select("run_month").collect()}
    months = [(month, arrived) for month, arrived in arrivals if month not in done]
    if months:
        _merge_months(spark, table_path, raw.where(F.col("month").isin([month for month, _ in months])), months)
    return merge_journal(spark, table_path)


def merge_stored_months(spark: SparkSession, data_dir: str, table_path: str) -> DataFrame:
    """Merge the landed files of a data folder into the merged table, which starts from its sales if there is none."""
    if _journal(spark, table_path) is None:
        create_merged_table(current_sales(retail_sales(spark, data_dir), MEASURES), table_path)
    return merge_by_month(spark, table_path, read_table(spark, data_dir, "sales_landing"))


def sales_merge_journal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each month of landed files changed in the sales table, built in a fresh folder."""
    return merge_stored_months(spark, data_dir, scratch_path(spark, "merged_sales"))
