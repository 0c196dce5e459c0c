-- Bookings after the change feed: deleted keys removed, other columns merged
-- one by one with the latest non-NULL changed value.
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
),
merged AS (
  SELECT r.index, r.hotel, coalesce(c.is_canceled, r.is_canceled) AS is_canceled, r.lead_time, r.arrival_date_year,
    r.arrival_date_month, r.arrival_date_week_number, r.arrival_date_day_of_month, r.stays_in_weekend_nights,
    r.stays_in_week_nights, r.adults, r.children, r.babies, r.meal, r.country, r.market_segment,
    r.distribution_channel, r.is_repeated_guest, r.previous_cancellations, r.previous_bookings_not_canceled,
    r.reserved_room_type, coalesce(c.assigned_room_type, r.assigned_room_type) AS assigned_room_type,
    r.booking_changes, r.deposit_type, r.agent, r.company, r.days_in_waiting_list, r.customer_type,
    coalesce(c.adr, r.adr) AS adr, r.required_car_parking_spaces, r.total_of_special_requests,
    coalesce(c.reservation_status, r.reservation_status) AS reservation_status,
    coalesce(c.reservation_status_date, r.reservation_status_date) AS reservation_status_date
  FROM reservations r LEFT JOIN compacted c ON r.index = c.index
  WHERE NOT coalesce(c.deleted, false)
)
SELECT * FROM merged
