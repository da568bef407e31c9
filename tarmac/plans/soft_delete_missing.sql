, h AS (
  SELECT entity, entity_key, drop_date,
         lead(drop_date) OVER (PARTITION BY entity, entity_key ORDER BY drop_date) AS nxt
  FROM entity_listings
)
SELECT entity, entity_key, drop_date + 1 AS deleted_date, drop_date AS last_seen_date
FROM h
WHERE (nxt IS NULL OR nxt > drop_date + 1) AND drop_date + 1 <= DATE '2025-09-30'
