WITH RECURSIVE
edges AS (
  SELECT DISTINCT origin_airport_id AS src, destination_airport_id AS dst
  FROM flight_feed
  WHERE drop_date = DATE '2025-09-30' AND origin_airport_id IS NOT NULL AND destination_airport_id IS NOT NULL
),
walk(node, hops) AS (
  SELECT 'AP0001', 0
  UNION
  SELECT e.dst, w.hops + 1 FROM walk AS w JOIN edges AS e ON e.src = w.node WHERE w.hops < 64
)
SELECT node AS airport_id, CAST(min(hops) AS INTEGER) AS hops FROM walk GROUP BY 1
