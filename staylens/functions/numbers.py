"""Rounding, ratios and the text form of values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def round_half_up(c: Column, places: int = 2) -> Column:
    """Round half away from zero (Spark's ROUND, not the banker's BROUND)."""
    return F.round(c, places)


def percentage(part: Column, whole: Column, places: int = 2) -> Column:
    """part / whole * 100 in that order, rounded half up; NULL when whole is 0 or NULL."""
    return F.round(F.try_divide(part, whole) * F.lit(100), places)


def _positional(s: Column) -> Column:
    """Rewrite Spark's E-notation double text ('-1.25E7') in positional form ('-12500000.0')."""
    body = F.regexp_replace(s, "^-", "")
    int_digits = F.regexp_extract(body, r"^([0-9]+)", 1)
    frac_digits = F.regexp_extract(body, r"\.([0-9]+)E", 1)
    exp = F.regexp_extract(body, r"E(-?[0-9]+)$", 1).cast("int")
    digits = F.concat(int_digits, frac_digits)
    point = F.length(int_digits) + exp  # how many digits stand before the point
    n = F.length(digits)
    whole = F.when(point <= 0, F.lit("0")).when(
        n <= point, F.concat(digits, F.repeat(F.lit("0"), point - n))
    ).otherwise(F.substr(digits, F.lit(1), point))
    frac = F.when(point <= 0, F.concat(F.repeat(F.lit("0"), -point), digits)).when(
        n <= point, F.lit("")
    ).otherwise(F.substr(digits, point + 1, n))
    frac = F.regexp_replace(frac, "0+$", "")
    frac = F.when(frac == "", F.lit("0")).otherwise(frac)
    whole = F.regexp_replace(whole, "^0+(?=[0-9])", "")
    sign = F.when(s.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    return F.concat(sign, whole, F.lit("."), frac)


def value_text(c: Column, dtype: T.DataType) -> Column:
    """A value as text: integers in plain decimal, doubles in their shortest exact form.

    Doubles are written positionally with at least one fractional digit
    (5400.0, -6.38, 10000000.0); NaN and the infinities keep their names.
    """
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        s = c.cast("double").cast("string")
        return F.when(s.contains("E"), _positional(s)).otherwise(s)
    return c.cast("string")
