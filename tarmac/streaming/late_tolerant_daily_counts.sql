SELECT booking_date,
       CAST(count(*) FILTER (WHERE first_drop = DATE '2025-08-31' OR first_drop - booking_date <= 3) AS BIGINT) AS accepted,
       CAST(count(*) FILTER (WHERE NOT (first_drop = DATE '2025-08-31' OR coalesce(first_drop - booking_date <= 3, FALSE)))
            AS BIGINT) AS rejected
FROM silver_bookings
GROUP BY 1
