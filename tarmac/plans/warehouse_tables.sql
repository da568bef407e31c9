-- Warehouse tables after every drop up to 2025-09-30, in DuckDB SQL over the
-- five landed feeds.  Used to check the Spark jobs; each report's own SQL
-- file continues this WITH clause.
WITH
booking_rows AS (
  SELECT drop_date, booking_id, passenger_id, flight_id, airport_id, seat_class,
         CAST(amount AS DOUBLE) AS amount, currency,
         CAST(booking_date AS DATE) AS booking_date, booking_channel
  FROM booking_feed
),
silver_bookings AS (
  SELECT booking_id, passenger_id, flight_id, airport_id, seat_class, amount, currency,
         booking_date, booking_channel, drop_date AS first_drop
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY booking_id
      ORDER BY drop_date, passenger_id NULLS FIRST, flight_id NULLS FIRST, airport_id NULLS FIRST,
               seat_class NULLS FIRST, amount NULLS FIRST, currency NULLS FIRST,
               booking_date NULLS FIRST, booking_channel NULLS FIRST) AS rn
    FROM booking_rows) AS ranked
  WHERE rn = 1
),
rates(currency, rate) AS (
  VALUES ('EUR', CAST(1.0 AS DECIMAL(12, 6))), ('USD', CAST(0.92 AS DECIMAL(12, 6))),
         ('GBP', CAST(1.16 AS DECIMAL(12, 6)))
),
fact AS (
  SELECT b.*, ROUND(CAST(b.amount AS DECIMAL(24, 6)) * r.rate, 2) AS eur,
         CAST(ROUND(CAST(b.amount AS DECIMAL(24, 6)) * r.rate, 2) * 100 AS BIGINT) AS eur_cents
  FROM silver_bookings AS b LEFT JOIN rates AS r ON b.currency = r.currency
),
flight_rows AS (
  SELECT drop_date, flight_id, flight_number, airline, origin_airport_id, destination_airport_id,
         CAST(flight_date AS DATE) AS flight_date,
         CASE WHEN length(departure_time) = 5 THEN departure_time || ':00' ELSE departure_time END
           AS departure_time,
         CASE WHEN length(arrival_time) = 5 THEN arrival_time || ':00' ELSE arrival_time END
           AS arrival_time,
         aircraft_type
  FROM flight_feed
),
flights AS (
  SELECT flight_id, flight_number, airline, origin_airport_id, destination_airport_id, flight_date,
         departure_time, arrival_time, aircraft_type,
         last_drop = DATE '2025-09-30' AS is_active,
         CASE WHEN last_drop < DATE '2025-09-30' THEN last_drop + 1 END AS deleted_date,
         first_drop + INTERVAL 6 HOUR AS insert_timestamp,
         LEAST(last_drop + 1, DATE '2025-09-30') + INTERVAL 6 HOUR AS update_timestamp
  FROM (
    SELECT *, row_number() OVER (PARTITION BY flight_id ORDER BY drop_date DESC) AS rn,
           min(drop_date) OVER (PARTITION BY flight_id) AS first_drop,
           max(drop_date) OVER (PARTITION BY flight_id) AS last_drop
    FROM flight_rows) AS ranked
  WHERE rn = 1
),
dim_flight AS (
  SELECT *,
         CAST(hour(CAST(arrival_time AS TIME)) * 60 + minute(CAST(arrival_time AS TIME))
              - hour(CAST(departure_time AS TIME)) * 60 - minute(CAST(departure_time AS TIME))
              + CASE WHEN CAST(arrival_time AS TIME) < CAST(departure_time AS TIME) THEN 1440 ELSE 0 END
              AS BIGINT) AS flight_duration_min,
         CAST(arrival_time AS TIME) < CAST(departure_time AS TIME) AS is_overnight
  FROM flights
),
airports AS (
  SELECT airport_id, iata_code, airport_name, city, country,
         last_drop = DATE '2025-09-30' AS is_active,
         CASE WHEN last_drop < DATE '2025-09-30' THEN last_drop + 1 END AS deleted_date,
         first_drop + INTERVAL 6 HOUR AS insert_timestamp,
         LEAST(last_drop + 1, DATE '2025-09-30') + INTERVAL 6 HOUR AS update_timestamp
  FROM (
    SELECT *, row_number() OVER (PARTITION BY airport_id ORDER BY drop_date DESC) AS rn,
           min(drop_date) OVER (PARTITION BY airport_id) AS first_drop,
           max(drop_date) OVER (PARTITION BY airport_id) AS last_drop
    FROM airport_feed) AS ranked
  WHERE rn = 1
),
passenger_rows AS (
  SELECT drop_date, passenger_id, first_name, last_name, gender, nationality, email,
         CAST(strptime(birth_date, '%Y-%m-%d') AS DATE) AS birth_date,
         CAST(strptime(signup_date, '%Y-%m-%d') AS DATE) AS signup_date,
         'EN' AS source_system
  FROM passenger_en_feed
  UNION ALL
  SELECT drop_date, id_passager, prenom, nom,
         CASE genre WHEN 'Homme' THEN 'Male' WHEN 'Femme' THEN 'Female' ELSE genre END,
         nationalite, email,
         CAST(strptime(date_naissance, '%d/%m/%Y') AS DATE),
         CAST(strptime(date_inscription, '%d/%m/%Y') AS DATE),
         'FR'
  FROM passenger_fr_feed
),
passengers AS (
  SELECT passenger_id, first_name, last_name, gender, nationality, email, birth_date, signup_date,
         source_system,
         last_drop = DATE '2025-09-30' AS is_active,
         CASE WHEN last_drop < DATE '2025-09-30' THEN last_drop + 1 END AS deleted_date,
         first_drop + INTERVAL 6 HOUR AS insert_timestamp,
         LEAST(last_drop + 1, DATE '2025-09-30') + INTERVAL 6 HOUR AS update_timestamp
  FROM (
    SELECT *, row_number() OVER (PARTITION BY passenger_id ORDER BY drop_date DESC) AS rn,
           min(drop_date) OVER (PARTITION BY passenger_id) AS first_drop,
           max(drop_date) OVER (PARTITION BY passenger_id) AS last_drop
    FROM passenger_rows) AS ranked
  WHERE rn = 1
),
dim_passenger AS (
  SELECT *,
         CASE WHEN age < 18 THEN '<18' WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34'
              WHEN age < 45 THEN '35-44' WHEN age < 55 THEN '45-54' WHEN age < 65 THEN '55-64'
              ELSE '65+' END AS age_bracket
  FROM (
    SELECT *, CAST(date_part('year', age(TIMESTAMP '2025-09-30', CAST(birth_date AS TIMESTAMP))) AS INTEGER)
                AS age
    FROM passengers) AS aged
),
entity_listings AS (
  SELECT 'airports' AS entity, airport_id AS entity_key, drop_date FROM airport_feed
  UNION ALL SELECT 'flights', flight_id, drop_date FROM flight_feed
  UNION ALL SELECT 'passengers', passenger_id, drop_date FROM passenger_en_feed
  UNION ALL SELECT 'passengers', id_passager, drop_date FROM passenger_fr_feed
)
