, ranked AS (
  SELECT *, row_number() OVER (
           PARTITION BY booking_id
           ORDER BY drop_date, passenger_id NULLS FIRST, flight_id NULLS FIRST, airport_id NULLS FIRST,
                    seat_class NULLS FIRST, CAST(amount AS DOUBLE) NULLS FIRST, currency NULLS FIRST,
                    CAST(booking_date AS DATE) NULLS FIRST, booking_channel NULLS FIRST) AS rn
  FROM booking_feed
),
kept AS (SELECT * FROM ranked WHERE rn = 1)
SELECT r.booking_id, CAST(count(*) AS BIGINT) AS times_received, CAST(count(DISTINCT r.drop_date) AS BIGINT) AS drops,
       min(r.drop_date) AS first_drop, max(r.drop_date) AS last_drop,
       bool_or(r.passenger_id IS DISTINCT FROM k.passenger_id OR r.flight_id IS DISTINCT FROM k.flight_id OR r.airport_id IS DISTINCT FROM k.airport_id OR r.seat_class IS DISTINCT FROM k.seat_class OR r.amount IS DISTINCT FROM k.amount OR r.currency IS DISTINCT FROM k.currency OR r.booking_date IS DISTINCT FROM k.booking_date OR r.booking_channel IS DISTINCT FROM k.booking_channel) AS differs
FROM booking_feed AS r JOIN kept AS k ON r.booking_id = k.booking_id
GROUP BY 1
HAVING count(*) > 1
