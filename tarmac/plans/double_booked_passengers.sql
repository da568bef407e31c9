, times AS (
  SELECT DISTINCT flight_id, flight_date + CAST(departure_time AS TIME) AS start,
         flight_date + CAST(arrival_time AS TIME)
           + CASE WHEN CAST(arrival_time AS TIME) < CAST(departure_time AS TIME) THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END AS finish
  FROM flight_rows
  WHERE drop_date = DATE '2025-09-30'
),
trips AS (
  SELECT DISTINCT b.passenger_id, t.*
  FROM silver_bookings AS b JOIN times AS t ON b.flight_id = t.flight_id
  WHERE b.passenger_id IS NOT NULL AND t.start < t.finish
)
SELECT a.passenger_id, a.flight_id, b.flight_id,
       CAST(date_diff('second', greatest(a.start, b.start), least(a.finish, b.finish)) AS BIGINT) AS overlap_seconds
FROM trips AS a JOIN trips AS b ON a.passenger_id = b.passenger_id AND a.flight_id < b.flight_id
WHERE greatest(a.start, b.start) < least(a.finish, b.finish)
