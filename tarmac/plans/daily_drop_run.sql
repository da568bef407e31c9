, d AS (SELECT DATE '2025-09-15' AS day),
hist AS (
  SELECT entity, entity_key, min(drop_date) AS first_drop,
         bool_or(drop_date = (SELECT day FROM d)) AS in_d,
         bool_or(drop_date = (SELECT day FROM d) - 1) AS in_prev,
         bool_or(drop_date < (SELECT day FROM d)) AS seen_before
  FROM entity_listings WHERE drop_date <= (SELECT day FROM d)
  GROUP BY 1, 2
),
snap AS (
  SELECT entity, CAST(count(*) FILTER (WHERE in_d AND NOT seen_before) AS BIGINT) AS keys_new,
         CAST(count(*) FILTER (WHERE in_d AND seen_before) AS BIGINT) AS keys_touched,
         CAST(count(*) FILTER (WHERE in_prev AND NOT in_d) AS BIGINT) AS keys_deactivated,
         CAST(count(*) FILTER (WHERE in_d AND seen_before AND NOT in_prev) AS BIGINT) AS keys_reactivated,
         CAST(count(*) FILTER (WHERE in_d) AS BIGINT) AS active_after,
         CAST(count(*) AS BIGINT) AS total_after
  FROM hist GROUP BY 1
),
bk AS (
  SELECT 'bookings' AS entity,
         CAST(count(DISTINCT booking_id) FILTER (WHERE drop_date = (SELECT day FROM d)
              AND booking_id NOT IN (SELECT booking_id FROM booking_feed WHERE drop_date < (SELECT day FROM d))) AS BIGINT)
           AS keys_new,
         CAST(0 AS BIGINT) AS keys_touched, CAST(0 AS BIGINT) AS keys_deactivated, CAST(0 AS BIGINT) AS keys_reactivated,
         CAST(count(DISTINCT booking_id) AS BIGINT) AS active_after, CAST(count(DISTINCT booking_id) AS BIGINT) AS total_after
  FROM booking_feed WHERE drop_date <= (SELECT day FROM d)
),
received AS (
  SELECT entity, CAST(count(*) AS BIGINT) AS rows_received FROM (
    SELECT 'airports' AS entity FROM airport_feed WHERE drop_date = DATE '2025-09-15'
    UNION ALL SELECT 'flights' FROM flight_feed WHERE drop_date = DATE '2025-09-15'
    UNION ALL SELECT 'passengers' FROM passenger_en_feed WHERE drop_date = DATE '2025-09-15'
    UNION ALL SELECT 'passengers' FROM passenger_fr_feed WHERE drop_date = DATE '2025-09-15'
    UNION ALL SELECT 'bookings' FROM booking_feed WHERE drop_date = DATE '2025-09-15') AS r
  GROUP BY 1
)
SELECT c.entity, DATE '2025-09-15' AS drop_date, coalesce(r.rows_received, 0) AS rows_received, c.keys_new,
       c.keys_touched, c.keys_deactivated, c.keys_reactivated, c.active_after, c.total_after
FROM (SELECT * FROM snap UNION ALL SELECT * FROM bk) AS c LEFT JOIN received AS r ON r.entity = c.entity
