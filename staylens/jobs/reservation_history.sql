-- Dated versions of each booking's status: values are carried forward until a change names a new one.
WITH valid AS (SELECT DISTINCT * FROM reservation_changes WHERE lower(trim(op)) IN ('update', 'delete')),
versions AS (
  SELECT *, row_number() OVER (PARTITION BY index, changed_at ORDER BY change_id DESC) AS newest,
    bool_or(lower(trim(op)) = 'delete') OVER same_time AS deleted_by_then,
    last_value(is_canceled IGNORE NULLS) OVER so_far AS canceled,
    last_value(reservation_status IGNORE NULLS) OVER so_far AS status,
    last_value(reservation_status_date IGNORE NULLS) OVER so_far AS status_date,
    last_value(adr IGNORE NULLS) OVER so_far AS rate,
    last_value(assigned_room_type IGNORE NULLS) OVER so_far AS room
  FROM valid
  WINDOW so_far AS (PARTITION BY index ORDER BY changed_at, change_id ROWS UNBOUNDED PRECEDING),
    same_time AS (PARTITION BY index ORDER BY changed_at RANGE UNBOUNDED PRECEDING)
)
SELECT index, CAST(changed_at AS TIMESTAMP) AS valid_from,
  CAST(lead(changed_at) OVER (PARTITION BY index ORDER BY changed_at) AS TIMESTAMP) AS valid_to, deleted_by_then AS deleted,
  canceled AS is_canceled, status AS reservation_status, status_date AS reservation_status_date, rate AS adr, room AS assigned_room_type
FROM versions WHERE newest = 1
