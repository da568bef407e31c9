, pax AS (SELECT * FROM passenger_rows),
flags AS (
  SELECT 'airports' AS entity, c.drop_date,
         p.airport_id IS NULL AND NOT EXISTS (SELECT 1 FROM airport_feed AS e WHERE e.airport_id = c.airport_id AND e.drop_date < c.drop_date) AS is_new,
         p.airport_id IS NULL AND EXISTS (SELECT 1 FROM airport_feed AS e WHERE e.airport_id = c.airport_id AND e.drop_date < c.drop_date) AS is_returned,
         p.airport_id IS NOT NULL AND (c.iata_code IS DISTINCT FROM p.iata_code OR c.airport_name IS DISTINCT FROM p.airport_name OR c.city IS DISTINCT FROM p.city OR c.country IS DISTINCT FROM p.country) AS is_changed,
         p.airport_id IS NOT NULL AND NOT (c.iata_code IS DISTINCT FROM p.iata_code OR c.airport_name IS DISTINCT FROM p.airport_name OR c.city IS DISTINCT FROM p.city OR c.country IS DISTINCT FROM p.country) AS is_unchanged
  FROM airport_feed AS c LEFT JOIN airport_feed AS p ON p.airport_id = c.airport_id AND p.drop_date = c.drop_date - 1
  UNION ALL
  SELECT 'flights' AS entity, c.drop_date,
         p.flight_id IS NULL AND NOT EXISTS (SELECT 1 FROM flight_feed AS e WHERE e.flight_id = c.flight_id AND e.drop_date < c.drop_date) AS is_new,
         p.flight_id IS NULL AND EXISTS (SELECT 1 FROM flight_feed AS e WHERE e.flight_id = c.flight_id AND e.drop_date < c.drop_date) AS is_returned,
         p.flight_id IS NOT NULL AND (c.flight_number IS DISTINCT FROM p.flight_number OR c.airline IS DISTINCT FROM p.airline OR c.origin_airport_id IS DISTINCT FROM p.origin_airport_id OR c.destination_airport_id IS DISTINCT FROM p.destination_airport_id OR c.flight_date IS DISTINCT FROM p.flight_date OR c.departure_time IS DISTINCT FROM p.departure_time OR c.arrival_time IS DISTINCT FROM p.arrival_time OR c.aircraft_type IS DISTINCT FROM p.aircraft_type) AS is_changed,
         p.flight_id IS NOT NULL AND NOT (c.flight_number IS DISTINCT FROM p.flight_number OR c.airline IS DISTINCT FROM p.airline OR c.origin_airport_id IS DISTINCT FROM p.origin_airport_id OR c.destination_airport_id IS DISTINCT FROM p.destination_airport_id OR c.flight_date IS DISTINCT FROM p.flight_date OR c.departure_time IS DISTINCT FROM p.departure_time OR c.arrival_time IS DISTINCT FROM p.arrival_time OR c.aircraft_type IS DISTINCT FROM p.aircraft_type) AS is_unchanged
  FROM flight_feed AS c LEFT JOIN flight_feed AS p ON p.flight_id = c.flight_id AND p.drop_date = c.drop_date - 1
  UNION ALL
  SELECT 'passengers' AS entity, c.drop_date,
         p.passenger_id IS NULL AND NOT EXISTS (SELECT 1 FROM pax AS e WHERE e.passenger_id = c.passenger_id AND e.drop_date < c.drop_date) AS is_new,
         p.passenger_id IS NULL AND EXISTS (SELECT 1 FROM pax AS e WHERE e.passenger_id = c.passenger_id AND e.drop_date < c.drop_date) AS is_returned,
         p.passenger_id IS NOT NULL AND (c.first_name IS DISTINCT FROM p.first_name OR c.last_name IS DISTINCT FROM p.last_name OR c.gender IS DISTINCT FROM p.gender OR c.nationality IS DISTINCT FROM p.nationality OR c.email IS DISTINCT FROM p.email OR c.birth_date IS DISTINCT FROM p.birth_date OR c.signup_date IS DISTINCT FROM p.signup_date OR c.source_system IS DISTINCT FROM p.source_system) AS is_changed,
         p.passenger_id IS NOT NULL AND NOT (c.first_name IS DISTINCT FROM p.first_name OR c.last_name IS DISTINCT FROM p.last_name OR c.gender IS DISTINCT FROM p.gender OR c.nationality IS DISTINCT FROM p.nationality OR c.email IS DISTINCT FROM p.email OR c.birth_date IS DISTINCT FROM p.birth_date OR c.signup_date IS DISTINCT FROM p.signup_date OR c.source_system IS DISTINCT FROM p.source_system) AS is_unchanged
  FROM pax AS c LEFT JOIN pax AS p ON p.passenger_id = c.passenger_id AND p.drop_date = c.drop_date - 1
),
vanished AS (
  SELECT 'airports' AS entity, p.drop_date + 1 AS drop_date, count(*) AS n
  FROM airport_feed AS p LEFT JOIN airport_feed AS c ON c.airport_id = p.airport_id AND c.drop_date = p.drop_date + 1
  WHERE c.airport_id IS NULL GROUP BY 1, 2
  UNION ALL
  SELECT 'flights' AS entity, p.drop_date + 1 AS drop_date, count(*) AS n
  FROM flight_feed AS p LEFT JOIN flight_feed AS c ON c.flight_id = p.flight_id AND c.drop_date = p.drop_date + 1
  WHERE c.flight_id IS NULL GROUP BY 1, 2
  UNION ALL
  SELECT 'passengers' AS entity, p.drop_date + 1 AS drop_date, count(*) AS n
  FROM pax AS p LEFT JOIN pax AS c ON c.passenger_id = p.passenger_id AND c.drop_date = p.drop_date + 1
  WHERE c.passenger_id IS NULL GROUP BY 1, 2
),
grid AS (
  SELECT e.entity, DATE '2025-09-01' + CAST(t.d AS INTEGER) AS drop_date
  FROM range(0, 30) AS t(d) CROSS JOIN (VALUES ('airports'), ('flights'), ('passengers')) AS e(entity)
),
counts AS (
  SELECT entity, drop_date, count(*) AS listed, count(*) FILTER (WHERE is_new) AS new_keys,
         count(*) FILTER (WHERE is_returned) AS returned_keys, count(*) FILTER (WHERE is_changed) AS changed_keys,
         count(*) FILTER (WHERE is_unchanged) AS unchanged_keys
  FROM flags GROUP BY 1, 2
)
SELECT g.entity, g.drop_date, CAST(coalesce(c.listed, 0) AS BIGINT) AS listed,
       CAST(coalesce(c.new_keys, 0) AS BIGINT) AS new_keys, CAST(coalesce(c.returned_keys, 0) AS BIGINT) AS returned_keys,
       CAST(coalesce(c.changed_keys, 0) AS BIGINT) AS changed_keys,
       CAST(coalesce(c.unchanged_keys, 0) AS BIGINT) AS unchanged_keys,
       CAST(coalesce(v.n, 0) AS BIGINT) AS vanished_keys
FROM grid AS g
LEFT JOIN counts AS c ON c.entity = g.entity AND c.drop_date = g.drop_date
LEFT JOIN vanished AS v ON v.entity = g.entity AND v.drop_date = g.drop_date
