, visits AS (
  SELECT DISTINCT b.passenger_id, f.destination_airport_id AS airport
  FROM silver_bookings AS b JOIN flights AS f ON b.flight_id = f.flight_id
  WHERE b.passenger_id IS NOT NULL AND f.destination_airport_id IS NOT NULL
),
single AS (SELECT airport, count(*) AS n FROM visits GROUP BY 1),
pairs AS (
  SELECT a.airport AS a, b.airport AS b, count(*) AS n
  FROM visits AS a JOIN visits AS b ON a.passenger_id = b.passenger_id AND a.airport < b.airport
  GROUP BY 1, 2
)
SELECT p.a, p.b, x.n, y.n, p.n,
       CAST(p.n AS DOUBLE) * (SELECT count(DISTINCT passenger_id) FROM visits) / (CAST(x.n AS DOUBLE) * y.n) AS lift
FROM pairs AS p JOIN single AS x ON p.a = x.airport JOIN single AS y ON p.b = y.airport
