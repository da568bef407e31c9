, seats AS (
  SELECT flight_id, seat_class, CAST(seats AS BIGINT) AS seats
  FROM seat_capacity_feed
  QUALIFY row_number() OVER (PARTITION BY flight_id, seat_class ORDER BY drop_date DESC) = 1
),
booked AS (SELECT flight_id, seat_class, count(*) AS n FROM silver_bookings GROUP BY 1, 2),
cabins AS (
  SELECT coalesce(s.flight_id, b.flight_id) AS flight_id, coalesce(s.seat_class, b.seat_class) AS seat_class,
         s.seats, coalesce(b.n, 0) AS booked
  FROM seats AS s FULL JOIN booked AS b ON s.flight_id = b.flight_id AND s.seat_class = b.seat_class
)
SELECT c.flight_id, c.seat_class, f.origin_airport_id, f.destination_airport_id, c.seats, c.booked,
       CASE WHEN c.seats <> 0 THEN c.booked / c.seats END AS load_factor
FROM cabins AS c JOIN flights AS f ON c.flight_id = f.flight_id
