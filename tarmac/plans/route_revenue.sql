SELECT f.origin_airport_id, f.destination_airport_id, CAST(count(*) AS BIGINT) AS nb_bookings,
       CAST(count(DISTINCT b.flight_id) AS BIGINT) AS nb_flights, CAST(sum(b.eur) AS DOUBLE) AS revenue_eur
FROM fact AS b JOIN flights AS f ON b.flight_id = f.flight_id
GROUP BY 1, 2
