-- Each change event once; copies of a change_id are equal in every column.
SELECT DISTINCT change_id, index, CAST(changed_at AS TIMESTAMP) AS changed_at, CAST(received_at AS TIMESTAMP) AS received_at,
  op, is_canceled, reservation_status, reservation_status_date, adr, assigned_room_type
FROM reservation_changes
