SELECT f.airline, strftime(b.booking_date, '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS nb_bookings,
       CAST(sum(b.eur) AS DOUBLE) AS revenue_eur,
       CAST((2 * sum(b.eur_cents) + count(b.eur_cents)) // (2 * count(b.eur_cents)) AS DOUBLE) / 100
         AS avg_amount_eur
FROM fact AS b LEFT JOIN flights AS f ON b.flight_id = f.flight_id
GROUP BY 1, 2
