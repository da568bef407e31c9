-- Listings that differ from the one before, with every passenger who had booked the flight by then.
, listed AS (
  SELECT flight_id, drop_date, flight_date, departure_time, arrival_time, lag(drop_date) OVER w AS old_drop, lag(flight_date) OVER w AS old_flight_date,
         lag(departure_time) OVER w AS old_departure_time, lag(arrival_time) OVER w AS old_arrival_time
  FROM flight_rows WINDOW w AS (PARTITION BY flight_id ORDER BY drop_date)
),
moved AS (
  SELECT * FROM listed WHERE old_drop IS NOT NULL AND (flight_date IS DISTINCT FROM old_flight_date
    OR departure_time IS DISTINCT FROM old_departure_time OR arrival_time IS DISTINCT FROM old_arrival_time)
),
notices AS (
  SELECT b.passenger_id, m.flight_id, m.drop_date AS changed_on, min(b.first_drop) AS received_on, m.old_flight_date,
         m.flight_date AS new_flight_date, m.old_departure_time, m.departure_time AS new_departure_time, m.old_arrival_time, m.arrival_time AS new_arrival_time
  FROM moved AS m JOIN silver_bookings AS b ON b.flight_id = m.flight_id AND b.booking_date < m.drop_date
  WHERE b.passenger_id IS NOT NULL
  GROUP BY ALL
)
SELECT passenger_id, flight_id, changed_on, greatest(changed_on, received_on) AS notified_on, old_flight_date, new_flight_date,
       old_departure_time, new_departure_time, old_arrival_time, new_arrival_time
FROM notices WHERE new_flight_date >= greatest(changed_on, received_on)
