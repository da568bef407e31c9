SELECT passenger_id, CAST(count(*) AS BIGINT) AS nb_bookings, CAST(sum(eur) AS DOUBLE) AS revenue_eur,
       min(booking_date) AS first_booking_date, max(booking_date) AS last_booking_date
FROM fact
WHERE passenger_id IS NOT NULL
GROUP BY 1
