SELECT entity, entity_key, max(drop_date) = DATE '2025-09-30' AS is_active,
       CASE WHEN max(drop_date) < DATE '2025-09-30' THEN max(drop_date) + 1 END AS deleted_date,
       min(drop_date) + INTERVAL 6 HOUR AS insert_timestamp,
       LEAST(max(drop_date) + 1, DATE '2025-09-30') + INTERVAL 6 HOUR AS update_timestamp
FROM entity_listings
GROUP BY 1, 2
