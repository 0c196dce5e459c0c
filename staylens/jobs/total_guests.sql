-- adults + truncated children (unreadable counts as 0) + babies.
SELECT index, CAST(adults + coalesce(CASE WHEN children > -2147483649 AND children < 2147483648 AND NOT isnan(children) THEN CAST(trunc(children) AS INTEGER) END, 0) + babies AS INTEGER) AS total_huespedes
FROM reservations
