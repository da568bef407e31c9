SELECT b.booking_date, f.airline, CAST(count(*) AS BIGINT) AS nb_bookings,
       CAST(sum(b.eur) AS DOUBLE) AS revenue_eur,
       CAST((2 * sum(b.eur_cents) + count(b.eur_cents)) // (2 * count(b.eur_cents)) AS DOUBLE) / 100
         AS avg_amount_eur,
       TIMESTAMP '2025-09-30 06:00:00' AS insert_timestamp,
       TIMESTAMP '2025-09-30 06:00:00' AS update_timestamp
FROM fact AS b LEFT JOIN flights AS f ON b.flight_id = f.flight_id
GROUP BY 1, 2
ORDER BY 1 NULLS LAST, 2 NULLS LAST
