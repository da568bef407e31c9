SELECT p.nationality, CAST(count(DISTINCT b.passenger_id) AS BIGINT) AS nb_passengers,
       CAST(count(*) AS BIGINT) AS nb_bookings, CAST(sum(b.eur) AS DOUBLE) AS revenue_eur
FROM fact AS b JOIN passengers AS p ON b.passenger_id = p.passenger_id
GROUP BY 1
