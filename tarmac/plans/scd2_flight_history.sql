, h AS (
  SELECT flight_id, drop_date, flight_number, airline, origin_airport_id, destination_airport_id, flight_date, departure_time, arrival_time, aircraft_type, lag(drop_date) OVER w AS prev_drop, lag(flight_number) OVER w AS p_flight_number, lag(airline) OVER w AS p_airline, lag(origin_airport_id) OVER w AS p_origin_airport_id, lag(destination_airport_id) OVER w AS p_destination_airport_id, lag(flight_date) OVER w AS p_flight_date, lag(departure_time) OVER w AS p_departure_time, lag(arrival_time) OVER w AS p_arrival_time, lag(aircraft_type) OVER w AS p_aircraft_type
  FROM flight_feed
  WINDOW w AS (PARTITION BY flight_id ORDER BY drop_date)
),
v AS (
  SELECT *, sum(CASE WHEN prev_drop IS NULL OR prev_drop < drop_date - 1 OR flight_number IS DISTINCT FROM p_flight_number OR airline IS DISTINCT FROM p_airline OR origin_airport_id IS DISTINCT FROM p_origin_airport_id OR destination_airport_id IS DISTINCT FROM p_destination_airport_id OR flight_date IS DISTINCT FROM p_flight_date OR departure_time IS DISTINCT FROM p_departure_time OR arrival_time IS DISTINCT FROM p_arrival_time OR aircraft_type IS DISTINCT FROM p_aircraft_type THEN 1 ELSE 0 END)
              OVER (PARTITION BY flight_id ORDER BY drop_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
  FROM h
)
SELECT flight_id, any_value(flight_number) AS flight_number, any_value(airline) AS airline, any_value(origin_airport_id) AS origin_airport_id, any_value(destination_airport_id) AS destination_airport_id, any_value(flight_date) AS flight_date, any_value(departure_time) AS departure_time, any_value(arrival_time) AS arrival_time, any_value(aircraft_type) AS aircraft_type, min(drop_date) AS valid_from,
       CASE WHEN max(drop_date) < DATE '2025-09-30' THEN max(drop_date) + 1 END AS valid_to,
       max(drop_date) = DATE '2025-09-30' AS is_current
FROM v
GROUP BY flight_id, version
