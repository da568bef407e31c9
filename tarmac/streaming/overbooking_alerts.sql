, changes AS (
  SELECT flight_id, seat_class, first_drop AS day, count(*) AS n, NULL AS seats, false AS listed
  FROM silver_bookings WHERE flight_id IS NOT NULL AND seat_class IS NOT NULL GROUP BY 1, 2, 3
  UNION ALL
  SELECT DISTINCT flight_id, seat_class, drop_date, 0, CAST(seats AS BIGINT), true FROM seat_capacity_feed
),
days AS (SELECT DISTINCT flight_id, seat_class, day FROM changes),
after AS (
  SELECT d.*,
         (SELECT sum(n) FROM changes AS c
          WHERE c.flight_id = d.flight_id AND c.seat_class = d.seat_class AND c.day <= d.day) AS booked,
         (SELECT arg_max_null(c.seats, c.day) FROM changes AS c
          WHERE c.listed AND c.flight_id = d.flight_id AND c.seat_class = d.seat_class AND c.day <= d.day) AS seats
  FROM days AS d
)
SELECT flight_id, seat_class, day, CAST(booked AS BIGINT), seats
FROM after WHERE booked > seats
QUALIFY row_number() OVER (PARTITION BY flight_id, seat_class ORDER BY day) = 1
