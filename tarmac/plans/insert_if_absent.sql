, day AS (
  SELECT *, row_number() OVER (
           PARTITION BY booking_id
           ORDER BY passenger_id NULLS FIRST, flight_id NULLS FIRST, airport_id NULLS FIRST, seat_class NULLS FIRST,
                    amount NULLS FIRST, currency NULLS FIRST, booking_date NULLS FIRST, booking_channel NULLS FIRST) AS rn
  FROM booking_rows WHERE drop_date = DATE '2025-09-15'
)
SELECT booking_id, passenger_id, flight_id, airport_id, seat_class, amount, currency, booking_date, booking_channel,
       TIMESTAMP '2025-09-15 06:00:00' AS insert_timestamp
FROM day
WHERE rn = 1 AND booking_id NOT IN (SELECT booking_id FROM booking_feed WHERE drop_date < DATE '2025-09-15')
