"""Type conversions that never raise, whatever the session's ANSI setting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INT_LOW = -2147483649.0  # exclusive bounds of the values that truncate into INT
_INT_HIGH = 2147483648.0


# Decimals with optional exponent, and the special names. Spark's cast also
# reads type suffixes and hexadecimal floats, but a code such as 2D is no number.
_NUMERIC_TEXT = r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\s*$"


def to_double(c: Column, dtype: T.DataType) -> Column:
    """The value as DOUBLE; text that is not a number gives NULL.

    Text is screened by its shape before the cast: a failed cast costs an
    exception per value, which dominates a scan of mostly non-numeric text.
    """
    if isinstance(dtype, T.StringType):
        return F.when(c.rlike(_NUMERIC_TEXT), c.try_cast("double"))
    return c.cast("double")


def to_int32(c: Column, dtype: T.DataType = T.DoubleType()) -> Column:
    """Truncate toward zero into a 32-bit INT.

    NULL, NaN, infinities and values outside the INT range give NULL. Text is
    read as a number first, so '2.0' gives 2 and 'NA' gives NULL.
    """
    if isinstance(dtype, (T.IntegerType, T.ShortType, T.ByteType)):
        return c.cast("int")
    d = to_double(c, dtype)
    # NaN compares above every number in Spark, so the upper bound excludes it.
    return F.when((d > F.lit(_INT_LOW)) & (d < F.lit(_INT_HIGH)), d.cast("int"))


def parse_day_month_year(c: Column, dtype: T.DataType = T.StringType()) -> Column:
    """Parse 'dd-MM-yy' text into a DATE, the year read as 2000-2099.

    Only exactly two digits, hyphen, two digits, hyphen, two digits parse;
    impossible dates, other shapes, surrounding blanks and NULL give NULL.
    A column that is already a DATE passes through.
    """
    if isinstance(dtype, T.DateType):
        return c
    if isinstance(dtype, T.TimestampType):
        return c.cast("date")
    s = c.cast("string")
    return F.when(
        s.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{2}$"),
        F.try_to_date(s, "dd-MM-yy"),
    )


def format_day_month_year(c: Column) -> Column:
    """Render a DATE as zero-padded 'dd/MM/yyyy' text."""
    return F.date_format(c, "dd/MM/yyyy")
