, per AS (
  SELECT flight_id, first_drop, count(*) AS n, sum(eur) AS s FROM fact GROUP BY 1, 2
),
at_arrival AS (
  SELECT p.*, (SELECT l.airline FROM flight_feed AS l
               WHERE l.flight_id = p.flight_id AND l.drop_date <= p.first_drop
               ORDER BY l.drop_date DESC LIMIT 1) AS airline
  FROM per AS p
),
cur AS (
  SELECT p.*, f.airline FROM per AS p LEFT JOIN flights AS f ON p.flight_id = f.flight_id
),
rows AS (
  SELECT airline, n AS n_a, s AS s_a, 0 AS n_c, CAST(NULL AS DECIMAL(38, 2)) AS s_c FROM at_arrival
  UNION ALL
  SELECT airline, 0, NULL, n, s FROM cur
)
SELECT airline, CAST(sum(n_a) AS BIGINT) AS nb_bookings_as_of, CAST(sum(s_a) AS DOUBLE) AS revenue_eur_as_of,
       CAST(sum(n_c) AS BIGINT) AS nb_bookings_current, CAST(sum(s_c) AS DOUBLE) AS revenue_eur_current
FROM rows
GROUP BY 1
