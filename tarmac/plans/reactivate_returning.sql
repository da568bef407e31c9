, h AS (
  SELECT entity, entity_key, drop_date,
         lag(drop_date) OVER (PARTITION BY entity, entity_key ORDER BY drop_date) AS prv
  FROM entity_listings
)
SELECT entity, entity_key, drop_date AS return_date, prv + 1 AS deleted_date
FROM h
WHERE prv < drop_date - 1
