"""Repair of mis-decoded and escape-laden text (artist and song names).

Producers sometimes send UTF-8 bytes that were decoded as Latin-1
(``BjÃ¶rk``) or the bytes spelled out as escapes (``Bj\\xc3\\xb6rk``).  The
repair takes a string whose characters are all below U+0100 as bytes,
expands backslash escapes, and decodes the result as UTF-8.  Any failure, a
character above U+00FF, NULL or empty text keeps the input unchanged.

Only text with a backslash needs escape expansion, which Spark has no
built-in for; that goes through an Arrow-batched pandas UDF.  All other text
is repaired natively (Latin-1 encode, then a UTF-8 validity check), so the
common path never leaves the JVM.  The UDF is handed NULL for every row
without a backslash, so those rows cost no Python work.
"""

from __future__ import annotations

import codecs
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LATIN1_ONLY = r"\A[\x00-\xff]*\z"

# Ship this module's code with each task, so Python workers need not have
# the package installed to run the repair.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def repair_string(text):
    """Repair one Python string; returns the input when repair fails."""
    if not text:
        return text
    try:
        as_bytes = text.encode("latin-1")
        expanded = codecs.decode(as_bytes, "unicode_escape").encode("latin-1")
        return expanded.decode("utf-8")
    except (UnicodeError, ValueError):
        return text


@F.pandas_udf(T.StringType())
def _repair_escaped(texts: pd.Series) -> pd.Series:
    present = texts.notna()
    out = pd.Series([None] * len(texts), index=texts.index, dtype=object)
    out[present] = texts[present].map(repair_string)
    return out


def repair_text_column(c) -> Column:
    """Column expression repairing one text column."""
    c = F.col(c) if isinstance(c, str) else c
    has_escape = c.contains("\\")
    native = F.when(
        c.rlike(_LATIN1_ONLY),
        F.coalesce(F.try_validate_utf8(F.encode(c, "ISO-8859-1").cast("string")), c),
    ).otherwise(c)
    escaped = _repair_escaped(F.when(has_escape, c))
    return F.when(c.isNull() | (c == ""), c).when(has_escape, escaped).otherwise(native)


def register_functions(spark) -> None:
    """Register ``repair_text(text)`` for SQL; it applies the full repair to every row."""
    spark.udf.register("repair_text", _repair_escaped)


def repair_text(df: DataFrame, columns=("artist", "song")) -> DataFrame:
    """Repair the given text columns of a DataFrame in place."""
    return df.withColumns({name: repair_text_column(name) for name in columns})
