SELECT age_bracket, seat_class, nb_bookings,
       CAST((2000 * nb_bookings + total) // (2 * total) AS DOUBLE) / 10 AS pct_of_bracket
FROM (SELECT p.age_bracket, b.seat_class, CAST(count(*) AS BIGINT) AS nb_bookings,
             sum(count(*)) OVER (PARTITION BY p.age_bracket) AS total
      FROM fact AS b JOIN dim_passenger AS p ON b.passenger_id = p.passenger_id
      GROUP BY 1, 2) AS g
