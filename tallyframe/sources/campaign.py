"""Parsing telemarketing call exports.

Each export line holds eleven comma-separated fields: id, contact, month,
day_of_week, duration (seconds), campaign (calls in this campaign), pdays
(999 = never contacted), previous, poutcome, default, y (1 = subscribed).
Text fields come in single quotes (``'may'``).

Two parses exist:

* the *strict* parse of the duration-range job: the month is kept exactly as
  exported (quotes and case included) and only the duration is typed;
* the *call* parse: every field typed and cleaned, one row per call id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.parsing import (
    INTEGER_PATTERN,
    ascii_lower,
    field,
    split_literal,
    strip_single_quotes,
    trim_spaces,
    typed_if,
)

CALL_COLUMNS = [
    "call_id",
    "contact",
    "month",
    "day_of_week",
    "duration",
    "campaign",
    "pdays",
    "previous",
    "poutcome",
    "default_status",
    "subscribed",
]

# Positions (1-based) of the text fields and their output names.
_TEXT_FIELDS = {2: "contact", 3: "month", 4: "day_of_week", 9: "poutcome", 10: "default_status"}
# Positions of the 32-bit integer fields and their output names.
_INT_FIELDS = {5: "duration", 6: "campaign", 7: "pdays", 8: "previous"}


def strict_duration_lines(lines: DataFrame) -> DataFrame:
    """Type the month and duration of each line the strict parse accepts.

    Adds ``month`` (3rd field, exact bytes), ``duration`` (5th field as int)
    and ``reason``: NULL for a used line, else ``blank``, ``header``,
    ``short`` or ``bad_duration``, the first that applies.
    """
    parts = split_literal(F.col("line"))
    staged = lines.withColumn("_parts", parts)
    duration_text = field(F.col("_parts"), 5)
    duration = typed_if(duration_text, INTEGER_PATTERN, "int")
    reason = (
        F.when(F.col("line") == "", F.lit("blank"))
        .when(field(F.col("_parts"), 1) == "id", F.lit("header"))
        .when(F.size("_parts") < 5, F.lit("short"))
        .when(duration.isNull(), F.lit("bad_duration"))
    )
    return staged.select(
        *lines.columns,
        field(F.col("_parts"), 3).alias("month"),
        duration.alias("duration"),
        reason.alias("reason"),
    )


def parse_calls(lines: DataFrame) -> DataFrame:
    """One typed row per distinct call id.

    A line is a call when it has exactly eleven fields, is not the header,
    fields 1 and 5 to 8 are integers (field 1 within 64 bits, the others
    within 32) and field 11 is ``0`` or ``1``. Text fields lose surrounding
    spaces and one pair of single quotes and are ASCII lower-cased. When
    several lines share a call id, the smallest ``(file_name, line_no)`` wins.
    """
    parts = F.col("_parts")
    typed = {
        "call_id": typed_if(field(parts, 1), INTEGER_PATTERN, "bigint"),
        **{name: ascii_lower(strip_single_quotes(trim_spaces(field(parts, i)))) for i, name in _TEXT_FIELDS.items()},
        **{name: typed_if(field(parts, i), INTEGER_PATTERN, "int") for i, name in _INT_FIELDS.items()},
        "subscribed": F.when(field(parts, 11).isin("0", "1"), field(parts, 11).cast("int")),
    }
    staged = lines.select("file_name", "line_no", split_literal(F.col("line")).alias("_parts")).where(
        (F.size("_parts") == 11) & (field(parts, 1) != "id")
    )
    typed_rows = staged.select("file_name", "line_no", *[expr.alias(name) for name, expr in typed.items()])
    numeric = ["call_id", *_INT_FIELDS.values(), "subscribed"]
    valid = typed_rows.where(F.greatest(*[F.col(c).isNull().cast("int") for c in numeric]) == 0)
    first_line = F.min(F.struct("file_name", "line_no", *CALL_COLUMNS[1:])).alias("_w")
    return valid.groupBy("call_id").agg(first_line).select(
        "call_id", *[F.col(f"_w.{c}").alias(c) for c in CALL_COLUMNS[1:]]
    )


__all__ = ["CALL_COLUMNS", "parse_calls", "strict_duration_lines"]
