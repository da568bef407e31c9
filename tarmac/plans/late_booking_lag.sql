SELECT drop_date, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(*) FILTER (WHERE CAST(booking_date AS DATE) = drop_date) AS BIGINT) AS on_time_rows,
       CAST(count(*) FILTER (WHERE CAST(booking_date AS DATE) < drop_date) AS BIGINT) AS late_rows,
       CAST(count(*) FILTER (WHERE CAST(booking_date AS DATE) > drop_date) AS BIGINT) AS early_rows,
       CAST(max(drop_date - CAST(booking_date AS DATE)) FILTER (WHERE CAST(booking_date AS DATE) < drop_date) AS INTEGER)
         AS max_lag_days
FROM booking_feed
WHERE drop_date >= DATE '2025-09-01'
GROUP BY 1
