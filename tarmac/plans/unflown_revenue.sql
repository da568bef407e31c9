SELECT CASE WHEN f.flight_date IS NULL THEN 'unknown'
            WHEN NOT f.is_active AND f.deleted_date <= f.flight_date THEN 'withdrawn'
            WHEN f.flight_date <= DATE '2025-09-30' THEN 'flown' ELSE 'unflown' END AS status,
       f.airline, strftime(f.flight_date, '%Y-%m') AS flight_month, count(*) AS nb_bookings,
       CAST(sum(b.eur) AS DOUBLE) AS revenue_eur
FROM fact AS b LEFT JOIN flights AS f ON b.flight_id = f.flight_id
GROUP BY 1, 2, 3
