, grid AS (
  SELECT e.entity, DATE '2025-08-31' + CAST(t.d AS INTEGER) AS drop_date
  FROM range(0, 31) AS t(d) CROSS JOIN (VALUES ('airports'), ('flights'), ('passengers')) AS e(entity)
),
listed AS (
  SELECT g.entity, g.drop_date, CAST(count(DISTINCT l.entity_key) AS BIGINT) AS listed
  FROM grid AS g LEFT JOIN entity_listings AS l ON l.entity = g.entity AND l.drop_date = g.drop_date
  GROUP BY 1, 2
)
SELECT c.entity, c.drop_date, c.listed, p.listed AS previous_listed,
       CASE WHEN p.listed <> 0 THEN c.listed / p.listed END AS ratio,
       CASE WHEN p.listed <> 0 THEN c.listed / p.listed < 0.9 END AS alert
FROM listed AS c JOIN listed AS p ON p.entity = c.entity AND p.drop_date = c.drop_date - 1
