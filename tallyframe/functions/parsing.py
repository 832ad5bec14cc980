"""Column expressions for splitting delimited lines and validating numbers.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

# Patterns end in \z: $ would also match before a final line break.
# Integer text: an optional minus sign, then digits.
INTEGER_PATTERN = r"^-?[0-9]+\z"
# Money text as the landed sales files carry it: at most two decimals.
MONEY_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
# Plain decimal text: digits with an optional fraction.
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# A number with optional sign, fraction and exponent.
FLOAT_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# The same, or one of the special values NaN, Infinity and -Infinity.
FLOAT_OR_SPECIAL_PATTERN = r"^([+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?|NaN|Infinity|-Infinity)\z"
# One field of a comma-separated line: a double-quoted field (with "" for a
# quote inside) or a run of non-comma characters, followed by its comma.
CSV_FIELD_PATTERN = r'("(?:[^"]|"")*+"|[^,]*),'
QUOTED_FIELD_PATTERN = r'(?s)^"(?:[^"]|"")*+"\z'
QUARTER_PATTERN = r"^Q([1-4]) ([0-9]{4})\z"
FOUR_DIGIT_YEAR_PATTERN = r"^[0-9]{4}\z"


def typed_if(text: Column, pattern: str, dtype: DataType | str) -> Column:
    """Cast ``text`` to ``dtype`` when it matches ``pattern``, else NULL.

    ``try_cast`` also turns an out-of-range value into NULL instead of
    failing the job.
    """
    return F.when(text.rlike(pattern), text.try_cast(dtype))


def split_literal(line: Column, sep: str = ",") -> Column:
    """Split on a literal separator, keeping every field (also trailing empties)."""
    return F.split(line, _regex_quote(sep), -1)


def split_dropping_trailing_empties(line: Column, sep: str = ",") -> Column:
    """Split like Java's ``String.split``: trailing empty fields are dropped.

    A line made only of separators yields an empty array.
    """
    q = _regex_quote(sep)
    stripped = F.regexp_replace(line, f"({q})+$", "")
    return F.when(stripped == "", F.array().cast("array<string>")).otherwise(F.split(stripped, q, -1))


def split_csv(line: Column) -> Column:
    """Split a comma-separated line, honouring double-quoted fields.

    A field that starts with a double quote runs to its closing quote, loses
    the quotes, and ``""`` inside it stands for one quote. Every other
    character, a stray quote included, is kept as it is.
    """
    raw = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(CSV_FIELD_PATTERN), 1)
    quoted = F.transform(raw, _unquote)
    # Most lines hold no double quote at all: a plain split gives the same fields faster.
    return F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(quoted)


def _unquote(field: Column) -> Column:
    inner = F.regexp_extract(field, r'(?s)^"(.*)"$', 1)
    return F.when(field.rlike(QUOTED_FIELD_PATTERN), F.regexp_replace(inner, '""', '"')).otherwise(field)


def project_fields(lines, fields: dict[str, tuple[int, DataType | str]], line: str = "line", sep: str = ","):
    """Typed columns from fields of a delimited line, by 1-based position.

    ``fields`` maps an output name to ``(position, type)``; other fields are
    ignored. A missing field or a value that does not convert is NULL.
    """
    parts = split_literal(F.col(line), sep)
    return lines.select(
        "*", *[F.try_element_at(parts, F.lit(pos)).try_cast(dtype).alias(name) for name, (pos, dtype) in fields.items()]
    )


def field(parts: Column, position: int) -> Column:
    """The 1-based field ``position`` of an array, NULL when the line is shorter."""
    return F.try_element_at(parts, F.lit(position))


def ascii_lower(text: Column) -> Column:
    """Lower-case only the ASCII letters A to Z."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def strip_single_quotes(text: Column) -> Column:
    """Remove one pair of enclosing single quotes, if present."""
    return F.regexp_replace(text, r"(?s)^'(.*)'$", "$1")


def trim_spaces(text: Column) -> Column:
    """Remove leading and trailing ASCII spaces (nothing else)."""
    return F.regexp_replace(text, r"^ +| +$", "")


def nan_to_null(value: Column) -> Column:
    """Turn NaN into NULL so min, max and arg-max ignore it."""
    return F.when(~F.isnan(value), value)


def _regex_quote(sep: str) -> str:
    return "".join("\\" + c if not c.isalnum() else c for c in sep)
