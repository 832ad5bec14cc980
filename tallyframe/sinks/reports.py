"""Tab-separated text reports.

A report is a DataFrame with one ``line`` column. Writing fails when the
folder exists, unless ``replace`` is set, so a finished report is never
overwritten by accident. Lines are written in ascending byte order of the
line: a distributed range sort, so each part file holds a contiguous,
sorted slice and the parts concatenate to the sorted report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions.render import java_double_string, java_float_string
from tallyframe.operators.ranks import number_rows


def write_report(lines: DataFrame, path: str, replace: bool = False, sort: bool = True, single_file: bool = False) -> None:
    """Write the ``line`` column of ``lines`` as a text folder at ``path``.

    With ``single_file`` the folder holds one part file. One task then writes the sorted slices one after another, so
    this suits reports, not large tables.
    """
    out = lines.select("line")
    if sort:
        out = out.orderBy("line")
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite" if replace else "errorifexists").text(path)


def numbered_report(lines: DataFrame) -> DataFrame:
    """``line_no, line``: report lines numbered from 1 in ascending byte order of the line."""
    return number_rows(lines.select("line"), ["line"], "line_no").select(F.col("line_no").cast("long"), "line")


def text(value: Column) -> Column:
    """A value as report text; NULL prints as an empty string."""
    return F.coalesce(value.cast("string"), F.lit(""))


def float_text(value: Column) -> Column:
    """A measure rendered as a Java float (``NaN`` for NULL)."""
    return java_float_string(value.cast("double"))


def double_text(value: Column) -> Column:
    """A measure rendered as a Java double (``NaN`` for NULL)."""
    return java_double_string(value.cast("double"))


def tab_line(key: Column, value: Column) -> Column:
    return F.concat(key, F.lit("\t"), value)
