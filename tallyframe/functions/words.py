"""Tokens and normalised words of free text.

A token is a maximal run of characters other than space, TAB, LF, CR and
form feed; the vertical tab and Unicode spaces belong to tokens. This is
exactly what whitespace splitting of the text jobs has always done, so case
and punctuation are kept.

A normalised word is a token after Unicode NFKC normalisation, full Unicode
lower-casing and removal of leading and trailing characters that are not
letters or digits. Spark has no NFKC function, so that step is a vectorised
pandas UDF; callers apply it to *distinct* tokens (after a Spark aggregation)
so the Python work grows with the vocabulary, not with the text.
"""

from __future__ import annotations

import functools
import sys
import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark import cloudpickle
from pyspark.sql import functions as F

# Ship this module's code with the UDFs, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Separator characters of the tokeniser: space, TAB, LF, CR and form feed.
TOKEN_PATTERN = "[^ \t\n\r\f]+"

_EDGE = regex.compile(r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$")


def tokens(text: Column) -> Column:
    """Array of the tokens of ``text``; an empty array for NULL or blank text."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0), F.array().cast("array<string>"))


def normalize_word_value(token: str | None) -> str | None:
    """NFKC, full lower-casing and edge-punctuation removal of one token."""
    if token is None:
        return None
    word = _EDGE.sub("", unicodedata.normalize("NFKC", token).lower())
    return word or None


def _normalize_series(tokens_: pd.Series) -> pd.Series:
    return tokens_.map(normalize_word_value)


@functools.cache
def _normalize_udf():
    return F.pandas_udf(_normalize_series, "string")


def normalize_word(token: Column) -> Column:
    """Vectorised :func:`normalize_word_value` (a pandas UDF); NULL when nothing is left."""
    return _normalize_udf()(token)


def _normalize_lists(lists: pa.Array) -> pa.Array:
    words = lists.flatten().dictionary_encode()
    normal = pa.array([normalize_word_value(w) for w in words.dictionary.to_pylist()], pa.string())
    ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), normal.take(words.indices))


@functools.cache
def _normalize_lists_udf():
    return F.arrow_udf(_normalize_lists, "array<string>")


def normalized_words(text: Column) -> Column:
    """Array of the normalised words of ``text`` in their order, repeats included.

    The words stay in their row, so nothing is shuffled; each distinct token of a batch is normalised once.
    """
    return F.array_compact(_normalize_lists_udf()(tokens(text)))
