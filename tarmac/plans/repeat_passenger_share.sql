SELECT month, CAST(count(*) AS BIGINT) AS passengers,
       CAST(count(*) FILTER (WHERE n >= 2) AS BIGINT) AS repeat_passengers,
       count(*) FILTER (WHERE n >= 2) / count(*) AS repeat_share
FROM (SELECT strftime(booking_date, '%Y-%m') AS month, passenger_id, count(*) AS n
      FROM fact WHERE passenger_id IS NOT NULL GROUP BY 1, 2) AS p
GROUP BY 1
