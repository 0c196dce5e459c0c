-- The status date rewritten as dd/MM/yyyy text; unparseable text gives NULL.
SELECT index, strftime(CASE WHEN regexp_full_match(reservation_status_date, '[0-9]{2}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime('20' || substr(reservation_status_date, 7, 2) || '-' || substr(reservation_status_date, 4, 2) || '-' || substr(reservation_status_date, 1, 2), '%Y-%m-%d') AS DATE) END, '%d/%m/%Y') AS reservation_status_date FROM reservations
