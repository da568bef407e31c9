, before AS (
  SELECT flight_id, min(drop_date) AS first_drop, max(drop_date) AS last_drop
  FROM flight_feed WHERE drop_date < DATE '2025-09-15' GROUP BY 1
)
SELECT d.flight_id, d.flight_number, d.airline, d.origin_airport_id, d.destination_airport_id, d.flight_date, d.departure_time, d.arrival_time, d.aircraft_type, b.flight_id IS NOT NULL AS was_known,
       TRUE AS is_active, CAST(NULL AS DATE) AS deleted_date,
       coalesce(b.first_drop, DATE '2025-09-15') + INTERVAL 6 HOUR AS insert_timestamp,
       TIMESTAMP '2025-09-15 06:00:00' AS update_timestamp
FROM flight_feed AS d LEFT JOIN before AS b ON b.flight_id = d.flight_id
WHERE d.drop_date = DATE '2025-09-15'
