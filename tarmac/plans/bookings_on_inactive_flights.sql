SELECT f.flight_id, f.airline, f.deleted_date, CAST(count(*) AS BIGINT) AS nb_bookings,
       CAST(sum(b.eur) AS DOUBLE) AS revenue_eur
FROM fact AS b JOIN flights AS f ON b.flight_id = f.flight_id
WHERE NOT f.is_active
GROUP BY 1, 2, 3
