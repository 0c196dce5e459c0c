-- One copy of each distinct whole row.
SELECT DISTINCT * FROM reservations
