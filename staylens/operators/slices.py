"""Ordered slices: per-key scans that never hold one key's rows in one task.

A window partitioned by a key puts all of that key's rows into one task, which
fails when a single key holds a large share of the table. Instead the rows are
range-partitioned on (key, order), so one key may span many balanced slices;
each slice is scanned on its own, and the few keys that cross a slice boundary
(at most two per slice) carry a small summary from the neighbouring slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staylens.sources.tables import checkpoint_dir


def range_slices(df: DataFrame, key: str, order: str, partitions: int | None = None) -> DataFrame:
    """Range-partition on (key, order), tag each row with its slice `_part`, and checkpoint.

    The checkpoint (in the shared checkpoint folder) fixes the slice of every
    row, so later reads agree on it even if tasks are retried.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    checkpoint_dir(spark)
    return df.repartitionByRange(n, key, order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)


def edge_totals(slices: DataFrame, key: str, *totals: Column) -> DataFrame:
    """(_part, key, totals) for the keys that may cross into another slice: the first and last of each.

    At most two rows per slice, so the result is small enough to broadcast.
    """
    bounds = slices.groupBy("_part").agg(F.min(key).alias("_first"), F.max(key).alias("_last"))
    edge_keys = bounds.select("_part", F.explode(F.array("_first", "_last")).alias(key)).distinct()
    return slices.join(F.broadcast(edge_keys), ["_part", key]).groupBy("_part", key).agg(*totals)


def min_after(slices: DataFrame, key: str, order: str, value: str, out: str) -> DataFrame:
    """Add `out`: the smallest `value` among rows of the same key with a strictly larger `order`.

    `order` must be numeric (e.g. microseconds). Rows with equal (key, order)
    always share a slice, so later slices only hold strictly larger orders.
    """
    within = F.min(value).over(
        Window.partitionBy("_part", key).orderBy(order).rangeBetween(1, Window.unboundedFollowing)
    )
    local = slices.withColumn("_local", within)
    edges = edge_totals(slices, key, F.min(value).alias("_slice_min"))
    carry = edges.withColumn(
        "_carry",
        F.min("_slice_min").over(
            Window.partitionBy(key).orderBy(F.col("_part")).rowsBetween(1, Window.unboundedFollowing)
        ),
    ).select("_part", key, "_carry")
    return (
        local.join(F.broadcast(carry), ["_part", key], "left")
        .withColumn(out, F.least(F.col("_local"), F.col("_carry")))
        .drop("_local", "_carry")
    )
