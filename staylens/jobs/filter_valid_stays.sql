-- Raw bookings that count as stays: not cancelled, rate >= 0 (NaN above every number).
SELECT * FROM reservations WHERE is_canceled = 0 AND (adr >= 0 OR isnan(adr))
