"""Incident records from downloaded CSV files.

A record may run over many lines, as narratives hold line breaks in double quotes. Spark therefore reads each file from
start to end in one task, a record at a time; a folder of files is shared by the tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.operators.grouped import latest_per_key

#: The columns of an incident file, in file order, and their types.
INCIDENT_FIELDS = {
    "report_id": "long",
    "occurred_on": "string",
    "occurred_time": "string",
    "location": "string",
    "operator": "string",
    "flight_no": "string",
    "aircraft_type": "string",
    "registration": "string",
    "aboard": "int",
    "fatalities": "int",
    "ground": "int",
    "summary": "string",
}

TIME_PATTERN = r"^(c )?([01][0-9]|2[0-3]):([0-5][0-9])\z"


def read_incident_records(spark: SparkSession, source: str) -> DataFrame:
    """Every record of the files in ``source``, typed, and as ``malformed`` the text of those that can't be read.

    A record is malformed if it has too few or too many fields, no ``report_id``, or text in a number's place. Each file
    starts with a header of the column names; a file with another header ends the job. An empty field is NULL. Texts keep
    their line breaks; only in files whose own lines end with CR LF does a CR LF within a text become LF.
    """
    schema = ", ".join(f"{name} string" for name in INCIDENT_FIELDS) + ", malformed string"
    read = spark.read.schema(schema).options(
        header=True, enforceSchema=False, multiLine=True, quote='"', escape='"', mode="PERMISSIVE", columnNameOfCorruptRecord="malformed")
    # Every field is read, also where a caller wants few: only then are records of a wrong length noticed.
    rows = read.csv(source).withColumn("record", F.to_json(F.struct(*INCIDENT_FIELDS)))
    typed = {name: F.nullif(F.col(name), F.lit("")).try_cast(kind) for name, kind in INCIDENT_FIELDS.items()}
    unread = [F.nullif(F.col(name), F.lit("")).isNotNull() & typed[name].isNull() for name, kind in INCIDENT_FIELDS.items() if kind != "string"]
    bad = F.col("malformed").isNotNull() | typed["report_id"].isNull()
    for fault in unread:
        bad = bad | fault
    return rows.select(*[value.alias(name) for name, value in typed.items()], F.when(bad, F.coalesce("malformed", "record")).alias("malformed"))


def occurred_date(text: Column) -> Column:
    """The date of ``MM/DD/YYYY`` or ``YYYY-MM-DD``; NULL for other text and for days that don't exist."""
    iso = F.regexp_replace(text, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$1-$2")
    return F.when(iso.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), iso.try_cast("date"))


def incident_table(records: DataFrame) -> DataFrame:
    """One typed row per report: the date, the minute of the day, and whether the time is approximate (``c 14:05``).

    Repeated records count once. Should records of one report differ, the largest by its fields in order stands, so it
    does not matter which file holds which.
    """
    good = records.where("malformed is null").drop("malformed")
    one = latest_per_key(good, ["report_id"], [c for c in good.columns if c != "report_id"])
    part = lambda i: F.regexp_extract("occurred_time", TIME_PATTERN, i)
    timed = F.col("occurred_time").rlike(TIME_PATTERN)
    rest = [c for c in good.columns if c not in ("report_id", "occurred_on", "occurred_time")]
    return one.select(
        "report_id",
        occurred_date(F.col("occurred_on")).alias("occurred_on"),
        F.when(timed, part(2).try_cast("int") * 60 + part(3).try_cast("int")).alias("minute_of_day"),
        F.when(timed, part(1) != "").alias("time_is_approximate"),
        *rest,
    )


def unreadable_times(records: DataFrame) -> DataFrame:
    """``report_id, field, value``: dates and times that are given but can't be read."""
    date, time = F.col("occurred_on"), F.col("occurred_time")
    faults = F.array(
        F.when(date.isNotNull() & occurred_date(date).isNull(), F.struct(F.lit("occurred_on").alias("field"), date.alias("value"))),
        F.when(~time.rlike(TIME_PATTERN), F.struct(F.lit("occurred_time").alias("field"), time.alias("value"))),
    )
    return records.where("malformed is null").select("report_id", F.inline(F.array_compact(faults))).distinct()


def load_incident_files(spark: SparkSession, source: str, path: str, replace: bool = False) -> DataFrame:
    """Load the files in ``source`` into tables below ``path`` and return the reports.

    ``reports`` holds one row per report, ``quarantine`` the malformed records and ``unreadable`` the dates and times
    that can't be read. The files are parsed once, into ``records``. Tables that exist are kept, and the job fails, unless ``replace`` is set.
    """
    mode = "overwrite" if replace else "errorifexists"
    read_incident_records(spark, source).write.mode(mode).parquet(f"{path}/records")
    records = spark.read.parquet(f"{path}/records")
    incident_table(records).write.mode(mode).parquet(f"{path}/reports")
    records.where("malformed is not null").select(F.col("malformed").alias("record")).write.mode(mode).parquet(f"{path}/quarantine")
    unreadable_times(records).write.mode(mode).parquet(f"{path}/unreadable")
    return spark.read.parquet(f"{path}/reports")
