SELECT strftime(p.signup_date, '%Y-%m') AS cohort, CAST(count(*) AS BIGINT) AS passengers,
       CAST(count(b.passenger_id) AS BIGINT) AS booking_passengers,
       CAST(coalesce(sum(b.n), 0) AS BIGINT) AS nb_bookings, CAST(coalesce(sum(b.s), 0) AS DOUBLE) AS revenue_eur
FROM passengers AS p
LEFT JOIN (SELECT passenger_id, count(*) AS n, sum(eur) AS s FROM fact GROUP BY 1) AS b
  ON p.passenger_id = b.passenger_id
GROUP BY 1
