SELECT booking_date, currency, CAST(count(*) AS BIGINT) AS nb_bookings,
       CAST(ROUND(sum(CAST(amount AS DECIMAL(24, 6))), 2) AS DOUBLE) AS revenue, CAST(sum(eur) AS DOUBLE) AS revenue_eur
FROM fact
GROUP BY 1, 2
