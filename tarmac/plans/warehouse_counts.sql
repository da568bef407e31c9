SELECT entity, CAST(count(*) AS BIGINT) AS total_rows,
       CAST(count(*) FILTER (WHERE last_drop = DATE '2025-09-30') AS BIGINT) AS active_rows,
       CAST(count(*) FILTER (WHERE last_drop < DATE '2025-09-30') AS BIGINT) AS inactive_rows
FROM (SELECT entity, entity_key, max(drop_date) AS last_drop FROM entity_listings GROUP BY 1, 2) AS k
GROUP BY 1
UNION ALL
SELECT 'bookings', count(DISTINCT booking_id), count(DISTINCT booking_id), 0 FROM booking_feed
