"""Month-name translations, as map lookups rather than Python UDFs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names, January first; the match is exact and case-sensitive.
ENGLISH_MONTHS = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]

# Spanish month names, January first.
SPANISH_MONTHS = [
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
]


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_name_es(c: str | Column, default: str = "0") -> Column:
    """Spanish name of an exact English month name; anything else, NULL included, gives `default`."""
    pairs = []
    for en, es in zip(ENGLISH_MONTHS, SPANISH_MONTHS):
        pairs += [F.lit(en), F.lit(es)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), _as_col(c)), F.lit(default))


def month_number(c: str | Column, default: int = 0) -> Column:
    """Calendar number 1-12 of an exact English month name; anything else gives `default`."""
    names = F.array(*[F.lit(m) for m in ENGLISH_MONTHS])
    pos = F.array_position(names, _as_col(c)).cast("int")
    return F.when(pos > 0, pos).otherwise(F.lit(default))


def spanish_month_number(c: str | Column, default: int = 0) -> Column:
    """Calendar number 1-12 of a Spanish month name; anything else gives `default`."""
    names = F.array(*[F.lit(m) for m in SPANISH_MONTHS])
    pos = F.array_position(names, _as_col(c)).cast("int")
    return F.when(pos > 0, pos).otherwise(F.lit(default))
