"""The booking status change feed: deduplication, compaction, merge and audit.

Delivery is at least once and out of order. A change is identified by its
change_id (copies are equal), ordered by (changed_at, change_id) - never by
when it was received - so redelivered or late events cannot overwrite newer
values. Column values are merged one column at a time: a NULL in a change
leaves the booking's value as it was.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.operators.slices import min_after, range_slices
from staylens.schema import CHANGE_VALUE_COLUMNS, KEY

UPDATE = "update"
DELETE = "delete"

COMPACT_COLUMNS = [KEY, "deleted", *CHANGE_VALUE_COLUMNS, "last_changed_at", "n_changes"]


def normalised_op(c: str = "op") -> Column:
    """The operation trimmed and lower-cased."""
    return F.lower(F.trim(F.col(c)))


def dedupe_change_events(changes: DataFrame) -> DataFrame:
    """One row per change_id; copies of an event are equal, so any copy serves."""
    return changes.dropDuplicates(["change_id"])


def valid_changes(changes: DataFrame) -> DataFrame:
    """Changes whose operation is 'update' or 'delete' after trimming and lower-casing."""
    return changes.where(normalised_op().isin(UPDATE, DELETE))


def compact_changes(changes: DataFrame) -> DataFrame:
    """One current-state row per key with at least one valid change.

    deleted is true when any valid change is a delete. Each value column holds
    the value of the latest change (by changed_at, then larger change_id)
    carrying a non-NULL value there. Duplicates need no prior pass: max_by and
    bool_or ignore copies and n_changes counts distinct change_ids. All of it
    is one aggregation with a map-side partial step, so a key with many
    changes is reduced before the shuffle.
    """
    v = valid_changes(changes)
    latest = F.struct(F.col("changed_at"), F.col("change_id"))
    aggs = [F.bool_or(normalised_op() == DELETE).alias("deleted")]
    for c in CHANGE_VALUE_COLUMNS:
        aggs.append(F.max_by(F.col(c), F.when(F.col(c).isNotNull(), latest)).alias(c))
    aggs += [
        F.max("changed_at").alias("last_changed_at"),
        F.count_distinct("change_id").alias("n_changes"),
    ]
    return v.groupBy(KEY).agg(*aggs).select(*COMPACT_COLUMNS)


def apply_changes(bookings: DataFrame, changes: DataFrame | None, compacted: DataFrame | None = None) -> DataFrame:
    """Merge the change feed into the bookings, keeping the bookings' columns.

    Bookings whose key has a valid delete are removed; other bookings take, per
    column, the latest non-NULL changed value. Bookings with a NULL key are
    untouched and changes for unknown keys are ignored. Repeated booking rows
    stay repeated. `compacted` may be given instead of `changes`.

    The bookings are scanned once. The join key is (key, salt): the salt is 0
    on both sides for real keys, and for NULL keys - which never match - it is
    the input split, so in a shuffle join they spread over many partitions
    instead of hashing to one. Both salts are built from the partition id,
    which keeps the optimizer from folding them into a constant and dropping
    them from the join key. The planner broadcasts the compacted side only
    when it is known to be small; otherwise AQE splits skewed partitions of
    the shuffle join.
    """
    compact = compact_changes(changes) if compacted is None else compacted
    right = compact.select(
        F.col(KEY).alias("_k"),
        (F.spark_partition_id() * F.lit(0)).alias("_salt_r"),
        F.col("deleted").alias("_deleted"),
        *[F.col(c).alias(f"_new_{c}") for c in CHANGE_VALUE_COLUMNS],
    )
    left = bookings.withColumn(
        "_salt", F.when(F.col(KEY).isNull(), F.spark_partition_id()).otherwise(F.spark_partition_id() * F.lit(0))
    )
    joined = left.join(right, (left[KEY] == right["_k"]) & (left["_salt"] == right["_salt_r"]), "left")
    kept = joined.where(~F.coalesce(F.col("_deleted"), F.lit(False)))
    out = []
    for f in bookings.schema.fields:
        if f.name in CHANGE_VALUE_COLUMNS:
            out.append(F.coalesce(F.col(f"_new_{f.name}").cast(f.dataType), F.col(f.name)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return kept.select(*out)


def orphan_changes(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """Distinct change events whose key no booking holds: (change_id, index, changed_at, op).

    Booking keys are made distinct (map-side first) before the anti join, so a
    key repeated across many bookings costs one row per task.
    """
    keys = bookings.select(KEY).where(F.col(KEY).isNotNull()).distinct()
    return (
        changes.join(keys, KEY, "left_anti")
        .dropDuplicates(["change_id"])
        .select("change_id", KEY, "changed_at", "op")
    )


def change_feed_audit(bookings: DataFrame, changes: DataFrame) -> DataFrame:
    """One row of data-quality counts for the change feed.

    n_rows and n_events count rows and distinct change_ids; the rest count
    distinct events: unknown operations, unknown bookings (orphans), late
    events (another event of the same key changed later but arrived earlier)
    and tied events (another event of the same key shares changed_at).
    """
    events = dedupe_change_events(changes).select(
        "change_id", KEY, "changed_at", "received_at", "op"
    )
    totals = changes.agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("change_id").alias("n_events")
    )
    unknown = events.agg(
        F.count_if(~F.coalesce(normalised_op().isin(UPDATE, DELETE), F.lit(False))).alias("n_unknown_op")
    )
    orphans = orphan_changes(bookings, changes).agg(F.count(F.lit(1)).alias("n_orphan"))
    tied = (
        events.groupBy(KEY, "changed_at")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") >= 2)
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_tied"))
    )
    timed = events.select(
        KEY,
        F.unix_micros("changed_at").alias("_changed"),
        F.unix_micros("received_at").alias("_received"),
    )
    slices = range_slices(timed, KEY, "_changed")
    later = min_after(slices, KEY, "_changed", "_received", "_min_received_later")
    late = later.agg(F.count_if(F.col("_min_received_later") < F.col("_received")).alias("n_late"))
    metrics = [
        ("n_rows", totals.select(F.col("n_rows").alias("_v"))),
        ("n_events", totals.select(F.col("n_events").alias("_v"))),
        ("n_unknown_op", unknown.select(F.col("n_unknown_op").alias("_v"))),
        ("n_orphan", orphans.select(F.col("n_orphan").alias("_v"))),
        ("n_late", late.select(F.col("n_late").alias("_v"))),
        ("n_tied", tied.select(F.col("n_tied").alias("_v"))),
    ]
    stacked = None
    for name, part in metrics:
        part = part.select(F.lit(name).alias("_metric"), F.col("_v").cast("bigint").alias("_v"))
        stacked = part if stacked is None else stacked.unionByName(part)
    names = [m for m, _ in metrics]
    wide = stacked.groupBy().pivot("_metric", names).agg(F.first("_v"))
    return wide.select(
        "n_rows",
        "n_events",
        (F.col("n_rows") - F.col("n_events")).alias("n_redelivered"),
        "n_unknown_op",
        "n_orphan",
        "n_late",
        "n_tied",
    )


def _latest(c: str) -> Column:
    return F.max(F.when(F.col(c).isNotNull(), F.struct(F.col("changed_at"), F.col("change_id"), F.col(c).alias("v"))))


def compact_partials(changes: DataFrame) -> DataFrame:
    """Mergeable compaction: per key, `deleted` and, per column, the latest non-NULL (changed_at, change_id, v).

    Partials of different slices of the feed merge with `merge_compact_partials`
    into the partial of the whole feed, in any order and with any repeats.
    """
    v = valid_changes(changes)
    return v.groupBy(KEY).agg(
        F.bool_or(normalised_op() == DELETE).alias("deleted"),
        *[_latest(c).alias(f"_latest_{c}") for c in CHANGE_VALUE_COLUMNS],
    )


def merge_compact_partials(partials: DataFrame, by: Sequence[str] = (KEY,)) -> DataFrame:
    """Merge partial compactions (one row per key and slice) into one row per key; `by` may name more that a key decides."""
    return partials.groupBy(*by).agg(
        F.bool_or("deleted").alias("deleted"),
        *[F.max(f"_latest_{c}").alias(f"_latest_{c}") for c in CHANGE_VALUE_COLUMNS],
    )


def finish_compact(partials: DataFrame) -> DataFrame:
    """(key, deleted, value columns) from partials, ready for `apply_changes`."""
    return partials.select(KEY, "deleted", *[F.col(f"_latest_{c}.v").alias(c) for c in CHANGE_VALUE_COLUMNS])
