"""Cleaning and enrichment of bookings: casts, dates, imputation and derived columns.

Every operator is a projection (no shuffle, no action) and keeps every row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.casts import format_day_month_year, parse_day_month_year, to_int32
from staylens.functions.months import month_name_es, month_number

# Float-typed count and id columns that the preparation casts to INT.
INT_CAST_COLUMNS = ["children", "agent", "company"]
# Text date columns, written dd-MM-yy.
DATE_COLUMNS = ["reservation_status_date"]
# Constants that replace a NULL, per column.
FILL_VALUES = {"country": "No Ubicado", "children": 0}


def _dtype(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def cast_integers(df: DataFrame, columns: Sequence[str] = INT_CAST_COLUMNS) -> DataFrame:
    """Cast `columns` in place to INT, truncating toward zero; unreadable values give NULL."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: to_int32(F.col(c), _dtype(df, c)) for c in present})


def parse_dates(df: DataFrame, columns: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """Parse each 'dd-MM-yy' text column in place into a DATE (NULL where it fails)."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: parse_day_month_year(F.col(c), _dtype(df, c)) for c in present})


def format_dates(df: DataFrame, columns: Sequence[str] = DATE_COLUMNS) -> DataFrame:
    """Rewrite each date column in place as 'dd/MM/yyyy' text; text is parsed first."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns(
        {c: format_day_month_year(parse_day_month_year(F.col(c), _dtype(df, c))) for c in present}
    )


def fill_nulls(df: DataFrame, values: Mapping[str, object] = FILL_VALUES) -> DataFrame:
    """Replace NULL (only NULL: NaN and texts such as 'NA' stay) with a constant per column."""
    out = {}
    for c, v in values.items():
        if c not in df.columns:
            continue
        out[c] = F.coalesce(F.col(c), F.lit(v).cast(_dtype(df, c)))
    return df.withColumns(out)


def total_guests(df: DataFrame, name: str = "total_huespedes") -> DataFrame:
    """Add adults + children + babies; NULL when any addend is NULL or the sum overflows."""
    return df.withColumn(name, F.try_add(F.try_add(F.col("adults"), F.col("children")), F.col("babies")))


def add_month_names(
    df: DataFrame,
    source: str = "arrival_date_month",
    spanish: str = "arrival_date_month_esp",
    number: str = "arrival_date_month_num",
) -> DataFrame:
    """Add the Spanish month name ('0' if unrecognised) and the month number (0 if unrecognised)."""
    return df.withColumns({spanish: month_name_es(source), number: month_number(source)})


def drop_columns(df: DataFrame, *columns: str) -> DataFrame:
    """Drop columns by name; unknown names are ignored."""
    return df.drop(*columns)


def rename_columns(df: DataFrame, names: Mapping[str, str]) -> DataFrame:
    """Rename columns, old name to new name."""
    return df.withColumnsRenamed(dict(names))


def clean_bookings(df: DataFrame) -> DataFrame:
    """Casts, date rewrite and imputation: the steps before any column is added or dropped."""
    return (
        df.transform(cast_integers)
        .transform(format_dates)
        .transform(fill_nulls)
    )


def prepare_bookings(df: DataFrame) -> DataFrame:
    """Clean and enrich every booking, keeping every row.

    children, agent and company become INT; the status date becomes dd/MM/yyyy
    text; NULL country becomes 'No Ubicado' and NULL children 0; then the guest
    total, the Spanish month name and the month number are added and the
    English month name is dropped.
    """
    return (
        df.transform(clean_bookings)
        .transform(total_guests)
        .transform(add_month_names)
        .drop("arrival_date_month")
    )
