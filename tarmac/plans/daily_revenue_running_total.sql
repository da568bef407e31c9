SELECT airline, booking_date, CAST(s AS DOUBLE) AS revenue_eur,
       CAST(sum(s) OVER (PARTITION BY airline ORDER BY booking_date NULLS LAST
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS running_revenue_eur
FROM (SELECT f.airline, b.booking_date, coalesce(sum(b.eur), 0) AS s
      FROM fact AS b LEFT JOIN flights AS f ON b.flight_id = f.flight_id
      GROUP BY 1, 2) AS g
