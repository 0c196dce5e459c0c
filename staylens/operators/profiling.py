"""Data-quality profiles of a table: shape, schema, summary statistics and NULLs.

Each profile is one aggregation over the table however many columns it has,
and returns a DataFrame with a fixed schema (long form, one row per column),
so the number of scans never depends on the table's width.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from staylens.functions.casts import to_double
from staylens.functions.numbers import value_text

# Columns per summary aggregation: each column keeps eight buffer fields and
# five results; Spark drops generated code for plans with more than 100
# fields or methods with too many parameters.
_COLUMNS_PER_AGG = 6

# Types whose distributions the profile plots: exactly INT and DOUBLE.
PLOTTED_TYPES = ("int", "double")


def table_shape(df: DataFrame) -> DataFrame:
    """One row: (n_rows, n_columns) of the table, every row counted."""
    return df.agg(F.count(F.lit(1)).alias("n_rows")).select(
        "n_rows", F.lit(len(df.columns)).cast("int").alias("n_columns")
    )


def schema_report(df: DataFrame) -> DataFrame:
    """One row per column: (position, column_name, data_type, nullable); reads no data."""
    rows = [
        (i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)
    ]
    schema = "position int, column_name string, data_type string, nullable boolean"
    return df.sparkSession.createDataFrame(rows, schema)


def _summary_part(df: DataFrame, fields: list[T.StructField]) -> DataFrame:
    aggs = []
    for i, f in enumerate(fields):
        c = F.col(f.name)
        d = to_double(c, f.dataType)
        aggs += [
            F.count(c).alias(f"n{i}"),
            F.avg(d).alias(f"mean{i}"),
            F.stddev_samp(d).alias(f"sd{i}"),
            F.min(c).alias(f"min{i}"),
            F.max(c).alias(f"max{i}"),
        ]
    wide = df.agg(*aggs)

    def is_double(f: T.StructField) -> bool:
        return isinstance(f.dataType, (T.DoubleType, T.FloatType))

    null_d = F.lit(None).cast("double")
    null_s = F.lit(None).cast("string")
    rows = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.col(f"n{i}").alias("n"),
                F.col(f"mean{i}").alias("mean"),
                F.col(f"sd{i}").alias("stddev"),
                F.lit(is_double(f)).alias("_dbl"),
                (F.col(f"min{i}").cast("double") if is_double(f) else null_d).alias("_min_d"),
                (F.col(f"max{i}").cast("double") if is_double(f) else null_d).alias("_max_d"),
                (null_s if is_double(f) else F.col(f"min{i}").cast("string")).alias("_min_s"),
                (null_s if is_double(f) else F.col(f"max{i}").cast("string")).alias("_max_s"),
            )
            for i, f in enumerate(fields)
        ]
    )
    # Doubles are rendered after the rows are unpacked, so the rendering is
    # one expression per row rather than one per column.
    return wide.select(F.inline(rows)).select(
        "column_name",
        "n",
        "mean",
        "stddev",
        F.when(F.col("_dbl"), value_text(F.col("_min_d"), T.DoubleType())).otherwise(F.col("_min_s")).alias("min"),
        F.when(F.col("_dbl"), value_text(F.col("_max_d"), T.DoubleType())).otherwise(F.col("_max_s")).alias("max"),
    )


def _numeric_summary(df: DataFrame, fields: list[T.StructField]) -> DataFrame:
    """Summary of numeric columns from their long form: one small grouped aggregation.

    Each row is unpacked into (column, value as double, value as bigint for
    integral columns) and aggregated by column; integral minima and maxima
    come from the bigint copy so they stay exact.
    """

    def unpack(f: T.StructField):
        integral = isinstance(f.dataType, T.IntegralType)
        return F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(not integral).alias("_dbl"),
            F.col(f.name).cast("double").alias("_d"),
            (F.col(f.name).cast("bigint") if integral else F.lit(None).cast("bigint")).alias("_l"),
        )

    long = df.select(F.inline(F.array(*[unpack(f) for f in fields])))
    agg = long.groupBy("column_name", "_dbl").agg(
        F.count("_d").alias("n"),
        F.avg("_d").alias("mean"),
        F.stddev_samp("_d").alias("stddev"),
        F.min("_d").alias("_min_d"),
        F.max("_d").alias("_max_d"),
        F.min("_l").alias("_min_l"),
        F.max("_l").alias("_max_l"),
    )
    return agg.select(
        "column_name",
        "n",
        "mean",
        "stddev",
        F.when(F.col("_dbl"), value_text(F.col("_min_d"), T.DoubleType())).otherwise(F.col("_min_l").cast("string")).alias("min"),
        F.when(F.col("_dbl"), value_text(F.col("_max_d"), T.DoubleType())).otherwise(F.col("_max_l").cast("string")).alias("max"),
    )


def summary_stats(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample stddev, min and max of each numeric or text column.

    n counts non-NULL values (NaN counts). mean and stddev are over the values
    read as double, text that is not a number left out. min and max use the
    column's own type and are rendered as text.

    Numeric columns are unpacked into a long form and summarised by one small
    grouped hash aggregation (generated code, compiled once, whatever the
    number of columns). Text columns, whose min and max need variable-width
    buffers, are summarised a few columns per aggregation so that each stays
    within Spark's limits for generated code. Each aggregation reads only its
    own columns, so every column is still scanned once.
    """
    fields = [f for f in df.schema.fields if columns is None or f.name in columns]
    numeric = [f for f in fields if isinstance(f.dataType, T.NumericType)]
    text = [f for f in fields if isinstance(f.dataType, (T.StringType, T.BooleanType))]
    parts = [_numeric_summary(df, numeric)] if numeric else []
    parts += [_summary_part(df, text[i : i + _COLUMNS_PER_AGG]) for i in range(0, len(text), _COLUMNS_PER_AGG)]
    if not parts:
        return df.sparkSession.createDataFrame(
            [], "column_name string, n bigint, mean double, stddev double, min string, max string"
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    order = {f.name: i for i, f in enumerate(fields)}
    position = F.create_map(*[x for name, i in order.items() for x in (F.lit(name), F.lit(i))])
    return out.orderBy(position[F.col("column_name")]).select(
        "column_name", "n", "mean", "stddev", "min", "max"
    )


def null_counts(df: DataFrame) -> DataFrame:
    """One row per column: (column_name, null_count). NaN and texts like 'NA' are values."""
    if not df.columns:
        return df.sparkSession.createDataFrame([], "column_name string, null_count bigint")
    wide = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(df.columns)])
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("null_count"))
            for i, c in enumerate(df.columns)
        ]
    )
    return wide.select(F.inline(rows))


def null_ratios(df: DataFrame) -> DataFrame:
    """(column_name, null_ratio) for each column holding a NULL: NULLs / rows, unrounded.

    Columns without NULLs have no row; an empty table gives no rows. The row
    count and every column's NULL count come from the same single scan.
    """
    if not df.columns:
        return df.sparkSession.createDataFrame([], "column_name string, null_ratio double")
    wide = df.agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"c{i}") for i, c in enumerate(df.columns)],
    )
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("null_count"))
            for i, c in enumerate(df.columns)
        ]
    )
    return (
        wide.select("n_rows", F.inline(rows))
        .where(F.col("null_count") > 0)
        .select("column_name", (F.col("null_count") / F.col("n_rows")).alias("null_ratio"))
    )


def numeric_column_names(df: DataFrame, types: Sequence[str] = PLOTTED_TYPES) -> list[str]:
    """Names of the columns whose type is one of `types` (e.g. 'int', 'double'), in table order."""
    return [f.name for f in df.schema.fields if f.dataType.simpleString() in types]


def numeric_columns(df: DataFrame, types: Sequence[str] = PLOTTED_TYPES) -> DataFrame:
    """Project onto the columns whose type is exactly one of `types`, in table order."""
    return df.select(*numeric_column_names(df, types))


def numeric_values(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Long list (column_name, value DOUBLE) of every usable value of the numeric columns.

    NULL and NaN are left out, each column on its own; repeated rows give
    repeated values. `keep` names extra columns (such as the key) to carry along.
    Unknown names in `columns` are ignored.
    """
    names = numeric_column_names(df) if columns is None else [c for c in columns if c in df.columns]
    if not names:
        return df.sparkSession.createDataFrame(
            [], T.StructType([df.schema[k] for k in keep] + [
                T.StructField("column_name", T.StringType()), T.StructField("value", T.DoubleType())
            ])
        )
    wide = df.select(*keep, *[F.col(c).cast("double").alias(c) for c in names])
    long = wide.unpivot(list(keep), names, "column_name", "value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def preview_rows(df: DataFrame, n: int = 5, key: str = "index") -> DataFrame:
    """The `n` rows with the smallest keys, ascending, NULL keys only if needed (a top-k)."""
    return df.orderBy(F.col(key).asc_nulls_last()).limit(n)
