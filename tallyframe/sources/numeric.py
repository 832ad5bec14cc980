"""Parsing numeric matrix rows of uneven width.

Each line holds comma-separated numbers; widths differ between lines.
Trailing empty fields are dropped (as Java's ``String.split`` does), so a
line of only commas has no field and adds nothing. A line is good when
every remaining field is a number (optional sign, digits, optional
fraction and exponent) or ``NaN``, ``Infinity``, ``-Infinity``. A blank
line, an empty field inside the line or any other text makes the line bad.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.parsing import FLOAT_OR_SPECIAL_PATTERN, split_dropping_trailing_empties


def classify_numeric_lines(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (array of text), ``values`` (array of double) and ``status``.

    ``status`` is ``good``, ``no_fields`` (only commas) or one of the bad
    reasons ``blank``, ``empty_field`` and ``not_a_number``.
    """
    fields = split_dropping_trailing_empties(F.col("line"))
    staged = lines.withColumn("fields", fields)
    status = (
        F.when(F.col("line") == "", F.lit("blank"))
        .when(F.size("fields") == 0, F.lit("no_fields"))
        .when(F.exists("fields", lambda f: f == ""), F.lit("empty_field"))
        .when(F.exists("fields", lambda f: ~f.rlike(FLOAT_OR_SPECIAL_PATTERN)), F.lit("not_a_number"))
        .otherwise(F.lit("good"))
    )
    return staged.withColumn("status", status).withColumn(
        "values", F.when(F.col("status") == "good", F.transform("fields", lambda f: f.try_cast("double")))
    )


def good_rows(lines: DataFrame) -> DataFrame:
    """``file_name``, ``line_no`` and ``values`` of the good lines."""
    return classify_numeric_lines(lines).where(F.col("status") == "good").select("file_name", "line_no", "fields", "values")


def numeric_cells(lines: DataFrame) -> DataFrame:
    """One row per field of every good line, with its 1-based column index.

    ``value`` is a double; ``value_text`` is the field as written (used for
    the single-precision variant, which rounds the text directly).
    """
    rows = good_rows(lines)
    cells = rows.select(
        "file_name",
        "line_no",
        F.posexplode(F.arrays_zip(F.col("fields").alias("t"), F.col("values").alias("v"))).alias("pos", "cell"),
    )
    return cells.select(
        "file_name",
        "line_no",
        (F.col("pos") + 1).cast("int").alias("column_index"),
        F.col("cell.v").alias("value"),
        F.col("cell.t").alias("value_text"),
    )


def bad_numeric_lines(lines: DataFrame) -> DataFrame:
    """Bad lines with their reason (``blank``, ``empty_field``, ``not_a_number``)."""
    return (
        classify_numeric_lines(lines)
        .where(F.col("status").isin("blank", "empty_field", "not_a_number"))
        .select("file_name", "line_no", "line", F.col("status").alias("reason"))
    )
