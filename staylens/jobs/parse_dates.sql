-- The status date parsed from exactly dd-MM-yy, the year read as 20yy.
SELECT index,
  CASE WHEN regexp_full_match(reservation_status_date, '[0-9]{2}-[0-9]{2}-[0-9]{2}')
    THEN CAST(try_strptime('20' || substr(reservation_status_date, 7, 2) || '-' || substr(reservation_status_date, 4, 2) || '-' || substr(reservation_status_date, 1, 2), '%Y-%m-%d') AS DATE)
  END AS reservation_status_date
FROM reservations
