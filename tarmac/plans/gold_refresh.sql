SELECT 'dim_airport' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM airports
UNION ALL SELECT 'dim_flight', count(*) FROM flights
UNION ALL SELECT 'dim_passenger', count(*) FROM passengers
UNION ALL SELECT 'dim_currency', count(*) FROM rates
UNION ALL SELECT 'fact_booking', count(*) FROM fact
UNION ALL SELECT 'agg_revenue_daily_airline', count(*) FROM (
  SELECT DISTINCT b.booking_date, f.airline FROM fact AS b LEFT JOIN flights AS f ON b.flight_id = f.flight_id) AS g
