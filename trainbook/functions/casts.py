"""Lenient conversions of note text to numbers.

Spark's own casts accept text that a plain decimal reading rejects (for
example a trailing 'f' or 'd'), so every conversion is guarded by an explicit
pattern and then done with `try_cast`, which never fails a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally with an exponent.
DECIMAL_WITH_EXPONENT = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# A plain decimal number without an exponent.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def to_double(c: Column, exponent: bool = True) -> Column:
    """Text that is a plain decimal number as DOUBLE, anything else NULL."""
    pattern = DECIMAL_WITH_EXPONENT if exponent else PLAIN_DECIMAL
    return F.when(c.rlike(pattern), c.try_cast("double"))


def comma_decimal_to_double(c: Column) -> Column:
    """Like `to_double` without exponent, after reading every ',' as '.'."""
    return to_double(F.replace(c, F.lit(","), F.lit(".")), exponent=False)


def digits_to_int(c: Column) -> Column:
    """Keep only ASCII digits; empty is NULL; beyond INT is NULL."""
    return F.nullif(F.regexp_replace(c, r"[^0-9]", ""), F.lit("")).try_cast("int")


def rounded_int(c: Column) -> Column:
    """Trimmed plain decimal text rounded half away from zero to INT.

    The first digit after the point decides, so no digit count can round a
    number twice. Text that is not a plain decimal, or a value beyond INT,
    gives NULL.
    """
    t = F.trim(c)
    whole = F.regexp_extract(t, r"^[+-]?([0-9]+)", 1).try_cast("decimal(38,0)")
    away = whole + F.when(t.rlike(r"\.[5-9]"), 1).otherwise(0)
    return F.when(t.rlike(PLAIN_DECIMAL), F.when(t.startswith("-"), -away).otherwise(away).try_cast("int"))
