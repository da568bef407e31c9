SELECT currency, CAST(count(*) AS BIGINT) AS nb_bookings,
       CAST(ROUND(sum(CAST(amount AS DECIMAL(24, 6))), 2) AS DOUBLE) AS total_amount,
       min(booking_date) AS first_booking_date, max(booking_date) AS last_booking_date
FROM silver_bookings
WHERE currency IS NULL OR currency NOT IN ('EUR', 'USD', 'GBP')
GROUP BY 1
