"""Dated versions of every booking's status, from the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from staylens.operators.changes import DELETE, normalised_op, valid_changes
from staylens.operators.slices import edge_totals, range_slices
from staylens.schema import CHANGE_VALUE_COLUMNS, KEY


def reservation_history(changes: DataFrame) -> DataFrame:
    """One version per booking key and time of a valid change, with the values that held from then on.

    valid_from is the time of the change and valid_to that of the key's next
    one, NULL on the last version. Each value column holds the latest value that
    is not NULL (by changed_at, then larger change_id), and deleted stays true
    from the first delete on. When and how often events were received doesn't
    matter, nor whether the bookings table knows the key. Changes without a key are left out.

    Changes of one time are merged before anything is shuffled. A key with many
    changes spans several slices; each slice takes over the values and the
    next time from its neighbours, so no task reads a whole key.
    """
    with_value = {c: F.max_by(c, F.when(F.col(c).isNotNull(), F.col("change_id"))).alias(c) for c in CHANGE_VALUE_COLUMNS}
    moments = (
        valid_changes(changes)
        .where(F.col(KEY).isNotNull())
        .groupBy(KEY, F.col("changed_at").alias("valid_from"))
        .agg(F.bool_or(normalised_op() == DELETE).alias("deleted"), *with_value.values())
        .withColumn("_at", F.unix_micros("valid_from"))
    )
    slices = range_slices(moments, KEY, "_at")
    edges = edge_totals(
        slices,
        KEY,
        F.min("valid_from").alias("_start"),
        F.bool_or("deleted").alias("_deleted"),
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("_at"))).alias(f"_{c}") for c in CHANGE_VALUE_COLUMNS],
    )
    by_slice = Window.partitionBy(KEY).orderBy("_part")
    earlier = by_slice.rowsBetween(Window.unboundedPreceding, -1)
    carried = edges.select(
        "_part",
        KEY,
        F.lead("_start").over(by_slice).alias("_next"),
        F.bool_or("_deleted").over(earlier).alias("_deleted"),
        *[F.last(f"_{c}", ignorenulls=True).over(earlier).alias(f"_{c}") for c in CHANGE_VALUE_COLUMNS],
    )
    in_order = Window.partitionBy("_part", KEY).orderBy("_at")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return slices.join(F.broadcast(carried), ["_part", KEY], "left").select(
        KEY,
        "valid_from",
        F.coalesce(F.lead("valid_from").over(in_order), F.col("_next")).alias("valid_to"),
        (F.bool_or("deleted").over(so_far) | F.coalesce("_deleted", F.lit(False))).alias("deleted"),
        *[F.coalesce(F.last(c, ignorenulls=True).over(so_far), F.col(f"_{c}")).alias(c) for c in CHANGE_VALUE_COLUMNS],
    )
