, listed AS (
  SELECT 'airports' AS entity, airport_id AS key, drop_date,
         CAST(row(iata_code, airport_name, city, country) AS VARCHAR) AS listing
  FROM airport_feed
  UNION ALL
  SELECT 'flights', flight_id, drop_date,
         CAST(row(flight_number, airline, origin_airport_id, destination_airport_id, flight_date,
                  departure_time, arrival_time, aircraft_type) AS VARCHAR)
  FROM flight_rows
  UNION ALL
  SELECT 'passengers', passenger_id, drop_date,
         CAST(row(first_name, last_name, gender, nationality, email, birth_date, signup_date, source_system) AS VARCHAR)
  FROM passenger_rows
),
keys AS (
  SELECT entity, key,
         min(drop_date) AS first_drop, max(drop_date) AS last_drop, arg_max(listing, drop_date) AS listing,
         min(drop_date) FILTER (WHERE drop_date <> DATE '2025-09-15') AS other_first,
         max(drop_date) FILTER (WHERE drop_date <> DATE '2025-09-15') AS other_last,
         arg_max(listing, drop_date) FILTER (WHERE drop_date <> DATE '2025-09-15') AS other_listing
  FROM listed
  GROUP BY entity, key
)
SELECT entity, key, CASE WHEN other_last IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM keys
WHERE other_last IS NULL OR first_drop <> other_first OR listing <> other_listing
   -- missed on the 15th before, on the 16th now
   OR last_drop = DATE '2025-09-14'
   OR (last_drop = DATE '2025-09-15' AND other_last <> DATE '2025-09-14')
UNION ALL
SELECT 'bookings', booking_id,
       CASE WHEN max(drop_date) = DATE '2025-09-15' THEN 'removed' ELSE 'changed' END
FROM booking_rows
GROUP BY booking_id
HAVING min(drop_date) = DATE '2025-09-15'
