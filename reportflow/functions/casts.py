"""Lenient casts from report text to table types.

Report values that do not fit the column type become NULL instead of failing the
load. Spark's ANSI casts raise on bad input and ``try_cast`` alone rejects text
such as ``12.7`` for integers, so the accepted forms are checked with a pattern
first and only then cast. Plain digits, as nearly all cells hold, take one pattern and one cast
in compiled code; only other text is trimmed and examined further.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reportflow.functions.text import with_value

# Numbers that need no trimming and fit any numeric type.
_PLAIN_INT = r"\A[+-]?[0-9]{1,9}\z"
_PLAIN_FLOAT = r"\A[+-]?[0-9]++(\.[0-9]*+)?\z"
# Characters trimmed from both ends before a numeric cast: U+0000 to U+0020.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# Integer text: optional sign, digits, optional fraction (truncated toward zero).
_INT_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)\z"
# Float text: decimal or exponent notation.
_FLOAT_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# Special float words, any case, optional sign.
_FLOAT_WORD = r"^[+-]?(nan|inf|infinity)\z"

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def trim_edges(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_CONTROL, "")


def int_from_text(c: Column) -> Column:
    """32-bit integer from text, NULL when the text is not an integer in range.

    ``' 12 '`` gives 12, ``'-12.7'`` gives -12, ``'.5'`` gives 0; exponents,
    words and values outside the 32-bit range give NULL.
    """

    def trimmed(t: Column) -> Column:
        sign = F.regexp_extract(t, r"^([+-]?)", 1)
        digits = F.regexp_extract(t, r"^[+-]?(\d*)", 1)
        whole = F.concat(sign, F.when(digits == "", F.lit("0")).otherwise(digits)).try_cast("bigint")
        return F.when(t.rlike(_INT_TEXT) & whole.between(_INT_MIN, _INT_MAX), whole.try_cast("int"))

    return F.when(c.rlike(_PLAIN_INT), c.try_cast("int")).otherwise(with_value(trim_edges(c), trimmed))


def float_from_text(c: Column, dtype: str = "float") -> Column:
    """Float from decimal, exponent or NaN/inf/infinity text; NULL otherwise.

    Values round to the column's precision and overflow to infinity.
    """

    def trimmed(t: Column) -> Column:
        word = F.lower(t)
        return (
            F.when(t.rlike(_FLOAT_TEXT), t.try_cast(dtype))
            .when(word.rlike(_FLOAT_WORD) & word.contains("nan"), F.lit(float("nan")).cast(dtype))
            .when(word.rlike(_FLOAT_WORD) & word.startswith("-"), F.lit(float("-inf")).cast(dtype))
            .when(word.rlike(_FLOAT_WORD), F.lit(float("inf")).cast(dtype))
        )

    return F.when(c.rlike(_PLAIN_FLOAT), c.try_cast(dtype)).otherwise(with_value(trim_edges(c), trimmed))


def cast_column(c: Column, dtype: T.DataType) -> Column:
    """Cast report text to ``dtype`` by the lenient rules; other types use ``try_cast``."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.IntegerType):
        return int_from_text(c)
    if isinstance(dtype, T.FloatType):
        return float_from_text(c, "float")
    if isinstance(dtype, T.DoubleType):
        return float_from_text(c, "double")
    if isinstance(dtype, (T.LongType, T.ShortType, T.ByteType)):
        t = trim_edges(c)
        return F.when(t.rlike(_INT_TEXT), t.try_cast("decimal(38,10)").try_cast(dtype)).cast(dtype)
    return trim_edges(c).try_cast(dtype)
