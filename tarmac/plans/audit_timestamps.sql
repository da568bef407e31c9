SELECT entity, entity_key, min(drop_date) + INTERVAL 6 HOUR AS insert_timestamp,
       LEAST(max(drop_date) + 1, DATE '2025-09-30') + INTERVAL 6 HOUR AS update_timestamp
FROM entity_listings
GROUP BY 1, 2
