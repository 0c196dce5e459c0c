-- Distinct change events whose key no booking holds.
SELECT DISTINCT change_id, index, CAST(changed_at AS TIMESTAMP) AS changed_at, op
FROM reservation_changes c
WHERE NOT EXISTS (SELECT 1 FROM reservations r WHERE r.index = c.index)
