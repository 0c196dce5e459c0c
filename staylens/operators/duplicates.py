"""Duplicate audits and exact deduplication.

Whole-row comparisons treat NULL as equal to NULL and NaN as equal to NaN
(Spark normalises NaN in grouping keys) and compare text exactly. Every
count is taken over the distinct rows, which the partial (map-side)
aggregation builds before the shuffle, so a key or row repeated across a
third of the table collapses to one row per task before it is exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.schema import KEY


def _row_counts(df: DataFrame) -> DataFrame:
    """One row per distinct whole row, with how many times it occurs (`_n`)."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))


def _distinct_with_null(c: Column) -> Column:
    """Distinct values of `c`, a NULL counting as one more value when present."""
    return F.count_distinct(c) + F.coalesce(F.max(c.isNull().cast("int")), F.lit(0))


def distinct_rows(df: DataFrame) -> DataFrame:
    """One row: n_distinct_rows, the number of distinct whole rows."""
    return df.distinct().agg(F.count(F.lit(1)).alias("n_distinct_rows"))


def distinct_keys(df: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """One row: n_distinct_keys, distinct values of `keys` with NULL as a value."""
    return df.select(*keys).distinct().agg(F.count(F.lit(1)).alias("n_distinct_keys"))


def duplicate_audit(df: DataFrame, key: str = KEY) -> DataFrame:
    """One row (n_rows, n_distinct_keys, n_distinct_rows); nothing is removed.

    The rows are reduced to distinct rows with their counts first; the key
    count is then taken over that smaller set.
    """
    counted = _row_counts(df)
    return counted.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_rows"),
        _distinct_with_null(F.col(key)).cast("bigint").alias("n_distinct_keys"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
    )


def duplicate_key_groups(df: DataFrame, key: str = KEY) -> DataFrame:
    """Keys on two or more rows: (key, n_rows, n_distinct_rows). NULL is one key."""
    return (
        _row_counts(df)
        .groupBy(key)
        .agg(F.sum("_n").cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows"))
        .where(F.col("n_rows") >= 2)
    )


def dedupe_exact_rows(df: DataFrame) -> DataFrame:
    """Keep one copy of each distinct whole row; rows that differ anywhere all stay."""
    return df.distinct()


def row_fingerprint(df: DataFrame) -> Column:
    """A 64-bit hash of the whole row that also encodes which columns are NULL.

    Spark's hash skips NULL fields, so (x, NULL) and (NULL, x) would collide;
    the NULL mask separates them. NaN hashes to one value.
    """
    mask = F.concat_ws("", *[F.col(c).isNull().cast("int").cast("string") for c in df.columns])
    return F.xxhash64(mask, *[F.col(c) for c in df.columns])


def distinct_keys_approx(df: DataFrame, key: str = KEY, rsd: float = 0.01) -> DataFrame:
    """One row: an HyperLogLog++ estimate of the distinct keys (NULL as one), no exact distinct."""
    c = F.col(key)
    est = F.approx_count_distinct(c, rsd) + F.coalesce(F.max(c.isNull().cast("int")), F.lit(0))
    return df.agg(est.cast("bigint").alias("n_distinct_keys"))


def distinct_rows_approx(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """One row: an estimate of the distinct whole rows from a sketch of row hashes.

    Only the fixed-size sketch is exchanged, never the rows themselves.
    """
    return df.agg(F.approx_count_distinct(row_fingerprint(df), rsd).cast("bigint").alias("n_distinct_rows"))
