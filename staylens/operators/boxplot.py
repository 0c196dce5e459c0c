"""Box-plot statistics and outliers per numeric column (Tukey's box plot).

Quartiles are linearly interpolated; the fences are q1 - 1.5 IQR and
q3 + 1.5 IQR. A whisker is the most extreme value on or inside its fence,
clamped so that it never lies inside the box; an outlier lies strictly
outside a fence. Nothing is removed from the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.profiling import numeric_column_names, numeric_values
from staylens.operators.quantiles import approx_quantiles, exact_quantiles, value_counts
from staylens.sources.tables import checkpoint_dir

BOX_COLUMNS = ["column_name", "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"]
_QUARTILES = (0.25, 0.5, 0.75)


def _column_list(df: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    names = numeric_column_names(df) if columns is None else [c for c in columns if c in df.columns]
    rows = [(i, c) for i, c in enumerate(names)]
    return df.sparkSession.createDataFrame(rows, "_pos int, column_name string")


def _fences(quartiles: DataFrame) -> DataFrame:
    iqr = F.col("q3") - F.col("q1")
    return quartiles.withColumns(
        {"_lo_fence": F.col("q1") - F.lit(1.5) * iqr, "_hi_fence": F.col("q3") + F.lit(1.5) * iqr}
    )


def _whiskers(counts: DataFrame, fences: DataFrame, weight: str | None) -> DataFrame:
    """Whiskers and outlier counts from (column_name, value[, weight]) and per-column fences."""
    v = F.col("value")
    w = F.col(weight) if weight else F.lit(1)
    # fences holds one row per numeric column, a bound fixed by the schema.
    joined = counts.join(F.broadcast(fences.select("column_name", "_lo_fence", "_hi_fence")), "column_name")
    outside = (v < F.col("_lo_fence")) | (v > F.col("_hi_fence"))
    return joined.groupBy("column_name").agg(
        F.min(F.when(v >= F.col("_lo_fence"), v)).alias("_wlo"),
        F.max(F.when(v <= F.col("_hi_fence"), v)).alias("_whi"),
        F.sum(F.when(outside, w).otherwise(F.lit(0))).cast("bigint").alias("n_outliers"),
    )


def _assemble(df: DataFrame, columns: Sequence[str] | None, quartiles: DataFrame, whiskers: DataFrame) -> DataFrame:
    # Both sides hold one row per numeric column, a bound set by the schema.
    stats = quartiles.join(F.broadcast(whiskers), "column_name", "left")
    out = _column_list(df, columns).join(F.broadcast(stats), "column_name", "left")
    return out.orderBy("_pos").select(
        "column_name",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
        "q1",
        "median",
        "q3",
        F.least(F.col("_wlo"), F.col("q1")).alias("whisker_low"),
        F.greatest(F.col("_whi"), F.col("q3")).alias("whisker_high"),
        F.when(F.col("n") > 0, F.col("n_outliers")).alias("n_outliers"),
    )


def box_stats(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Exact box-plot statistics per INT/DOUBLE column (NULL and NaN left out, repeats kept).

    Values are reduced to per-column value counts once (checkpointed);
    quartiles, whiskers and outlier counts are all computed from those
    counts, never from the raw rows again. A column without values gives
    n = 0 and NULLs.
    """
    # The value counts (one row per distinct value of each column) feed the
    # quartiles, the sizes and the whiskers: materialise them once so the raw
    # rows are scanned once.
    checkpoint_dir(df.sparkSession)
    counts = value_counts(numeric_values(df, columns)).checkpoint(eager=True)
    q = exact_quantiles(counts, _QUARTILES).select(
        "column_name", "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    )
    fences = _fences(q)
    return _assemble(df, columns, q, _whiskers(counts, fences, "cnt"))


def box_stats_approx(df: DataFrame, columns: Sequence[str] | None = None, accuracy: int = 10000) -> DataFrame:
    """Box-plot statistics with sketch quartiles (rank error <= n / accuracy), exact n.

    Fences, whiskers and outlier counts are exact for the returned quartiles.
    """
    values = numeric_values(df, columns)
    q = approx_quantiles(values, _QUARTILES, accuracy=accuracy).select(
        "column_name", "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    )
    fences = _fences(q)
    return _assemble(df, columns, q, _whiskers(values, fences, None))


def box_fences(stats: DataFrame) -> DataFrame:
    """(column_name, lower, upper) fences from box statistics."""
    iqr = F.col("q3") - F.col("q1")
    return stats.where(F.col("n") > 0).select(
        "column_name",
        (F.col("q1") - F.lit(1.5) * iqr).alias("lower"),
        (F.col("q3") + F.lit(1.5) * iqr).alias("upper"),
    )


def outlier_values(
    df: DataFrame, key: str = "index", columns: Sequence[str] | None = None, stats: DataFrame | None = None
) -> DataFrame:
    """(key, column_name, value) for each value strictly outside its column's fences.

    Repeated rows give repeated output rows; a NULL key stays NULL. The fences
    table has one row per numeric column and is broadcast.
    """
    stats = box_stats(df, columns) if stats is None else stats
    fences = box_fences(stats)
    values = numeric_values(df, columns, keep=[key])
    v = F.col("value")
    return (
        values.join(F.broadcast(fences), "column_name")
        .where((v < F.col("lower")) | (v > F.col("upper")))
        .select(key, "column_name", "value")
    )
