"""Rendering numbers the way the text reports print them.

The reports print average prices as 32-bit floats in Java's style: the
shortest decimal that reads back to the same float32, at least one digit
after the point, scientific notation (``1.2345678E7``) at 10^7 and above and
below 10^-3, and ``NaN`` for a missing value. Spark's own float-to-string
cast follows the running JDK, whose shortest-digit behaviour changed across
versions, so the digits come from numpy's shortest float32 repr instead.
"""

from __future__ import annotations

import functools
import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Ship this module's code with the UDFs, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def java_float_text(value: float | None, kind: type[np.floating] = np.float32) -> str:
    """Render ``value`` rounded to float32 as Java prints a float, or with ``np.float64`` as it prints a double."""
    if value is None or (isinstance(value, float) and math.isnan(value)):
        return "NaN"
    f = kind(value)
    if np.isnan(f):
        return "NaN"
    if np.isinf(f):
        return "Infinity" if f > 0 else "-Infinity"
    if f == 0:
        return "-0.0" if math.copysign(1.0, float(f)) < 0 else "0.0"
    sign = "-" if f < 0 else ""
    mantissa, exponent = np.format_float_scientific(abs(f), unique=True, trim="-").split("e")
    digits = mantissa.replace(".", "")
    exp = int(exponent)
    if 1e-3 <= abs(float(f)) < 1e7:
        if exp >= 0:
            whole = digits[: exp + 1].ljust(exp + 1, "0")
            frac = digits[exp + 1 :] or "0"
        else:
            whole = "0"
            frac = "0" * (-exp - 1) + digits
        return f"{sign}{whole}.{frac}"
    frac = digits[1:] or "0"
    return f"{sign}{digits[0]}.{frac}E{exp}"


def plain_double_text(value: float | None) -> str | None:
    """The fewest digits that read back as ``value``, without an exponent: ``489``, ``0.34754797``."""
    if value is None:
        return None
    if math.isfinite(value):
        return np.format_float_positional(value, unique=True, trim="-")
    return "NaN" if math.isnan(value) else "Infinity" if value > 0 else "-Infinity"


def _render_plain(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for values in batches:
        yield pa.array([plain_double_text(v) for v in values.to_pylist()], pa.string())


def _render_series(values: pd.Series) -> pd.Series:
    return pd.Series([java_float_text(None if pd.isna(v) else float(v)) for v in values], dtype=object)


def _render_doubles(values: pd.Series) -> pd.Series:
    return pd.Series([java_float_text(None if pd.isna(v) else float(v), np.float64) for v in values], dtype=object)


@functools.cache
def _plain_udf():
    return F.arrow_udf(_render_plain, "string")


def plain_double_string(value: Column) -> Column:
    """Vectorised :func:`plain_double_text`; NULL stays NULL."""
    return _plain_udf()(value)


@functools.cache
def _render_udf(render=_render_series):
    return F.pandas_udf(render, "string")


def java_float_string(value: Column) -> Column:
    """Vectorised :func:`java_float_text` over a double column (NULL gives NaN)."""
    return _render_udf()(value)


def java_double_string(value: Column) -> Column:
    """The same in double precision."""
    return _render_udf(_render_doubles)(value)
