, fkeys AS (SELECT DISTINCT flight_id AS k FROM flight_feed),
akeys AS (SELECT DISTINCT airport_id AS k FROM airport_feed),
pkeys AS (SELECT DISTINCT passenger_id AS k FROM passenger_en_feed UNION SELECT DISTINCT id_passager FROM passenger_fr_feed)
SELECT 'booking_flight' AS relation, CAST(count(*) AS BIGINT) AS checked_rows,
       CAST(count(*) FILTER (WHERE flight_id IS NULL) AS BIGINT) AS null_rows,
       CAST(count(*) FILTER (WHERE flight_id IS NOT NULL AND flight_id NOT IN (SELECT k FROM fkeys)) AS BIGINT) AS orphan_rows
FROM silver_bookings
UNION ALL
SELECT 'booking_passenger', count(*), count(*) FILTER (WHERE passenger_id IS NULL),
       count(*) FILTER (WHERE passenger_id IS NOT NULL AND passenger_id NOT IN (SELECT k FROM pkeys))
FROM silver_bookings
UNION ALL
SELECT 'booking_airport', count(*), count(*) FILTER (WHERE airport_id IS NULL),
       count(*) FILTER (WHERE airport_id IS NOT NULL AND airport_id NOT IN (SELECT k FROM akeys))
FROM silver_bookings
UNION ALL
SELECT 'flight_origin', count(*), count(*) FILTER (WHERE origin_airport_id IS NULL),
       count(*) FILTER (WHERE origin_airport_id IS NOT NULL AND origin_airport_id NOT IN (SELECT k FROM akeys))
FROM flights
UNION ALL
SELECT 'flight_destination', count(*), count(*) FILTER (WHERE destination_airport_id IS NULL),
       count(*) FILTER (WHERE destination_airport_id IS NOT NULL AND destination_airport_id NOT IN (SELECT k FROM akeys))
FROM flights
