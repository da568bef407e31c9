SELECT f.flight_id, f.airline, f.origin_airport_id, f.destination_airport_id, f.flight_date,
       CAST(count(*) AS BIGINT) AS nb_bookings, CAST(sum(b.eur) AS DOUBLE) AS revenue_eur
FROM fact AS b JOIN flights AS f ON b.flight_id = f.flight_id
GROUP BY 1, 2, 3, 4, 5
ORDER BY nb_bookings DESC, f.flight_id
LIMIT 20
