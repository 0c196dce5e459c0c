-- Data-quality counts of the change feed.
WITH events AS (SELECT DISTINCT * FROM reservation_changes),
counts AS (
  SELECT
    (SELECT count(*) FROM reservation_changes) AS n_rows,
    (SELECT count(*) FROM events) AS n_events,
    (SELECT count(*) FROM events WHERE coalesce(lower(trim(op)) NOT IN ('update', 'delete'), true)) AS n_unknown_op,
    (SELECT count(*) FROM events e WHERE NOT EXISTS (SELECT 1 FROM reservations r WHERE r.index = e.index)) AS n_orphan,
    (SELECT count(*) FROM events e WHERE EXISTS (
      SELECT 1 FROM events o WHERE o.index = e.index AND o.changed_at > e.changed_at AND o.received_at < e.received_at)) AS n_late,
    (SELECT count(*) FROM events e WHERE EXISTS (
      SELECT 1 FROM events o WHERE o.index = e.index AND o.changed_at = e.changed_at AND o.change_id <> e.change_id)) AS n_tied
)
SELECT n_rows, n_events, n_rows - n_events AS n_redelivered, n_unknown_op, n_orphan, n_late, n_tied FROM counts
