"""Exact and approximate quantiles per group, without holding a group in one task.

Exact quantiles need the global rank of values within their group. A window
partitioned by the group would put a whole group (e.g. every value of one
column) into one task, so ranks are computed in two levels instead:

1. values are reduced to (group, value, cnt) by a partial/final aggregation;
2. those rows are range-partitioned on (group, value), so a large group spans
   many balanced partitions, and each partition takes running counts of its
   own slice;
3. a small table of per-partition totals (partitions x groups rows, a bound
   known before execution) gives each slice its offset, which is broadcast
   back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staylens.sources.tables import checkpoint_dir


def value_counts(values: DataFrame, group: str = "column_name", value: str = "value") -> DataFrame:
    """(group, value, cnt): how many times each value occurs in each group."""
    return values.groupBy(group, value).agg(F.count(F.lit(1)).alias("cnt"))


def cumulative_counts(
    counts: DataFrame,
    group: str = "column_name",
    value: str = "value",
    count: str = "cnt",
    partitions: int | None = None,
) -> DataFrame:
    """Add `_end`: how many values of the group are <= this value (ranks end at _end - 1).

    The range-partitioned slices are checkpointed to the shared checkpoint
    folder so that the per-slice totals and the slices themselves are read from
    one materialisation, whatever the range sampler or a retried task does.
    """
    spark = counts.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_dir(spark)
    slices = (
        counts.repartitionByRange(n, group, value)
        .withColumn("_part", F.spark_partition_id())
        .withColumn(
            "_run",
            F.sum(count).over(
                Window.partitionBy("_part", group)
                .orderBy(value)
                .rowsBetween(Window.unboundedPreceding, Window.currentRow)
            ),
        )
        .checkpoint(eager=True)
    )
    totals = slices.groupBy("_part", group).agg(F.max("_run").alias("_tot"))
    offsets = totals.withColumn(
        "_off",
        F.coalesce(
            F.sum("_tot").over(
                Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_tot")
    # offsets has at most partitions x groups rows: safe to broadcast.
    return (
        slices.join(F.broadcast(offsets), ["_part", group])
        .withColumn("_end", F.col("_off") + F.col("_run"))
        .drop("_part", "_run", "_off")
    )


def exact_quantiles(
    counts: DataFrame,
    probs: Sequence[float],
    group: str = "column_name",
    value: str = "value",
    count: str = "cnt",
) -> DataFrame:
    """(group, n, q0, q1, ...): linearly interpolated quantiles of each group.

    With values sorted ascending and 0-based, the p-quantile is
    x[f] + (h - f)(x[f+1] - x[f]), where h = (n - 1)p and f = floor(h).
    `counts` holds (group, value, cnt) as `value_counts` builds it.
    """
    ranked = cumulative_counts(counts, group, value, count)
    sizes = counts.groupBy(group).agg(F.sum(count).alias("n"))
    targets = sizes.select(
        group,
        "n",
        F.posexplode(F.array(*[F.lit(float(p)) for p in probs])).alias("_qi", "_p"),
    )
    h = (F.col("n") - 1).cast("double") * F.col("_p")
    targets = targets.select(
        group,
        "_qi",
        F.floor(h).cast("bigint").alias("_lo"),
        F.least(F.floor(h).cast("bigint") + 1, F.col("n") - 1).alias("_hi"),
        (h - F.floor(h)).alias("_frac"),
    )
    start = F.col("_end") - F.col(count)
    hits = ranked.join(F.broadcast(targets), group).where(
        ((start <= F.col("_lo")) & (F.col("_lo") < F.col("_end")))
        | ((start <= F.col("_hi")) & (F.col("_hi") < F.col("_end")))
    )
    lo_val = F.max(F.when((start <= F.col("_lo")) & (F.col("_lo") < F.col("_end")), F.col(value)))
    hi_val = F.max(F.when((start <= F.col("_hi")) & (F.col("_hi") < F.col("_end")), F.col(value)))
    per_q = hits.groupBy(group, "_qi").agg(lo_val.alias("_x0"), hi_val.alias("_x1"), F.first("_frac").alias("_frac"))
    per_q = per_q.withColumn("_q", F.col("_x0") + F.col("_frac") * (F.col("_x1") - F.col("_x0")))
    wide = per_q.groupBy(group).pivot("_qi", list(range(len(probs)))).agg(F.first("_q"))
    wide = wide.select(group, *[F.col(str(i)).alias(f"q{i}") for i in range(len(probs))])
    return sizes.join(wide, group, "left")


def approx_quantiles(
    values: DataFrame,
    probs: Sequence[float],
    group: str = "column_name",
    value: str = "value",
    accuracy: int = 10000,
) -> DataFrame:
    """(group, n, q0, q1, ...) from a mergeable quantile sketch: rank error <= n / accuracy.

    Each returned quantile is a value of the group. Memory per group is
    bounded by `accuracy`, whatever the group's size.
    """
    q = F.percentile_approx(value, [float(p) for p in probs], accuracy)
    agg = values.groupBy(group).agg(F.count(F.lit(1)).alias("n"), q.alias("_qs"))
    return agg.select(group, "n", *[F.col("_qs")[i].alias(f"q{i}") for i in range(len(probs))])
