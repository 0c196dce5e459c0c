-- Position, name, type and nullability of each raw column.
SELECT CAST(position AS INTEGER) AS position, column_name, data_type, nullable FROM (VALUES
  (1, 'index', 'bigint', true),
  (2, 'hotel', 'string', true),
  (3, 'is_canceled', 'int', true),
  (4, 'lead_time', 'int', true),
  (5, 'arrival_date_year', 'int', true),
  (6, 'arrival_date_month', 'string', true),
  (7, 'arrival_date_week_number', 'int', true),
  (8, 'arrival_date_day_of_month', 'int', true),
  (9, 'stays_in_weekend_nights', 'int', true),
  (10, 'stays_in_week_nights', 'int', true),
  (11, 'adults', 'int', true),
  (12, 'children', 'double', true),
  (13, 'babies', 'int', true),
  (14, 'meal', 'string', true),
  (15, 'country', 'string', true),
  (16, 'market_segment', 'string', true),
  (17, 'distribution_channel', 'string', true),
  (18, 'is_repeated_guest', 'int', true),
  (19, 'previous_cancellations', 'int', true),
  (20, 'previous_bookings_not_canceled', 'int', true),
  (21, 'reserved_room_type', 'string', true),
  (22, 'assigned_room_type', 'string', true),
  (23, 'booking_changes', 'int', true),
  (24, 'deposit_type', 'string', true),
  (25, 'agent', 'double', true),
  (26, 'company', 'double', true),
  (27, 'days_in_waiting_list', 'int', true),
  (28, 'customer_type', 'string', true),
  (29, 'adr', 'double', true),
  (30, 'required_car_parking_spaces', 'int', true),
  (31, 'total_of_special_requests', 'int', true),
  (32, 'reservation_status', 'string', true),
  (33, 'reservation_status_date', 'string', true)
) AS t(position, column_name, data_type, nullable)
