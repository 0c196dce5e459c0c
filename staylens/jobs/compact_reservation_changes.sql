-- One current-state row per key with valid changes: latest non-NULL value per
-- column by (changed_at, change_id), deleted if any valid delete.
WITH valid AS (SELECT DISTINCT * FROM reservation_changes WHERE lower(trim(op)) IN ('update', 'delete')),
compacted AS (
  SELECT index, bool_or(lower(trim(op)) = 'delete') AS deleted,
    (max(struct_pack(t := changed_at, id := change_id, v := is_canceled)) FILTER (WHERE is_canceled IS NOT NULL)).v AS is_canceled,
    (max(struct_pack(t := changed_at, id := change_id, v := reservation_status)) FILTER (WHERE reservation_status IS NOT NULL)).v AS reservation_status,
    (max(struct_pack(t := changed_at, id := change_id, v := reservation_status_date)) FILTER (WHERE reservation_status_date IS NOT NULL)).v AS reservation_status_date,
    (max(struct_pack(t := changed_at, id := change_id, v := adr)) FILTER (WHERE adr IS NOT NULL)).v AS adr,
    (max(struct_pack(t := changed_at, id := change_id, v := assigned_room_type)) FILTER (WHERE assigned_room_type IS NOT NULL)).v AS assigned_room_type,
    CAST(max(changed_at) AS TIMESTAMP) AS last_changed_at,
    count(DISTINCT change_id) AS n_changes
  FROM valid GROUP BY index
)
SELECT * FROM compacted
