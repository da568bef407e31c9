SELECT 'airport_feed' AS feed, drop_date, 'airport_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE airport_id IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT airport_id) AS BIGINT) AS distinct_count, CAST(max(length(airport_id)) AS INTEGER) AS max_length FROM airport_feed GROUP BY drop_date
  UNION ALL
  SELECT 'airport_feed' AS feed, drop_date, 'iata_code' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE iata_code IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT iata_code) AS BIGINT) AS distinct_count, CAST(max(length(iata_code)) AS INTEGER) AS max_length FROM airport_feed GROUP BY drop_date
  UNION ALL
  SELECT 'airport_feed' AS feed, drop_date, 'airport_name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE airport_name IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT airport_name) AS BIGINT) AS distinct_count, CAST(max(length(airport_name)) AS INTEGER) AS max_length FROM airport_feed GROUP BY drop_date
  UNION ALL
  SELECT 'airport_feed' AS feed, drop_date, 'city' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE city IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT city) AS BIGINT) AS distinct_count, CAST(max(length(city)) AS INTEGER) AS max_length FROM airport_feed GROUP BY drop_date
  UNION ALL
  SELECT 'airport_feed' AS feed, drop_date, 'country' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE country IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT country) AS BIGINT) AS distinct_count, CAST(max(length(country)) AS INTEGER) AS max_length FROM airport_feed GROUP BY drop_date
  UNION ALL
  SELECT 'flight_feed' AS feed, drop_date, 'flight_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE flight_id IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT flight_id) AS BIGINT) AS distinct_count, CAST(max(length(flight_id)) AS INTEGER) AS max_length FROM flight_feed GROUP BY drop_date
  UNION ALL
  SELECT 'flight_feed' AS feed, drop_date, 'flight_number' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE flight_number IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT flight_number) AS BIGINT) AS distinct_count, CAST(max(length(flight_number)) AS INTEGER) AS max_length FROM flight_feed GROUP BY drop_date
  UNION ALL
  SELECT 'flight_feed' AS feed, drop_date, 'airline' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE airline IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT airline) AS BIGINT) AS distinct_count, CAST(max(length(airline)) AS INTEGER) AS max_length FROM flight_feed GROUP BY drop_date
  UNION ALL
  SELECT 'flight_feed' AS feed, drop_date, 'origin_airport_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE origin_airport_id IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT origin_airport_id) AS BIGINT) AS distinct_count, CAST(max(length(origin_airport_id)) AS INTEGER) AS max_length FROM flight_feed GROUP BY drop_date
  UNION ALL
  SELECT 'flight_feed' AS feed, drop_date, 'destination_airport_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE destination_airport_id IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT destination_airport_id) AS BIGINT) AS distinct_count, CAST(max(length(destination_airport_id)) AS INTEGER) AS max_length FROM flight_feed GROUP BY drop_date
  UNION ALL
  SELECT 'flight_feed' AS feed, drop_date, 'flight_date' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE flight_date IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT flight_date) AS BIGINT) AS distinct_count, CAST(max(length(flight_date)) AS INTEGER) AS max_length FROM flight_feed GROUP BY drop_date
  UNION ALL
  SELECT 'flight_feed' AS feed, drop_date, 'departure_time' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE departure_time IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT departure_time) AS BIGINT) AS distinct_count, CAST(max(length(departure_time)) AS INTEGER) AS max_length FROM flight_feed GROUP BY drop_date
  UNION ALL
  SELECT 'flight_feed' AS feed, drop_date, 'arrival_time' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE arrival_time IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT arrival_time) AS BIGINT) AS distinct_count, CAST(max(length(arrival_time)) AS INTEGER) AS max_length FROM flight_feed GROUP BY drop_date
  UNION ALL
  SELECT 'flight_feed' AS feed, drop_date, 'aircraft_type' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE aircraft_type IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT aircraft_type) AS BIGINT) AS distinct_count, CAST(max(length(aircraft_type)) AS INTEGER) AS max_length FROM flight_feed GROUP BY drop_date
  UNION ALL
  SELECT 'passenger_en_feed' AS feed, drop_date, 'passenger_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE passenger_id IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT passenger_id) AS BIGINT) AS distinct_count, CAST(max(length(passenger_id)) AS INTEGER) AS max_length FROM passenger_en_feed GROUP BY drop_date
  UNION ALL
  SELECT 'passenger_en_feed' AS feed, drop_date, 'first_name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE first_name IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT first_name) AS BIGINT) AS distinct_count, CAST(max(length(first_name)) AS INTEGER) AS max_length FROM passenger_en_feed GROUP BY drop_date
  UNION ALL
  SELECT 'passenger_en_feed' AS feed, drop_date, 'last_name' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE last_name IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT last_name) AS BIGINT) AS distinct_count, CAST(max(length(last_name)) AS INTEGER) AS max_length FROM passenger_en_feed GROUP BY drop_date
  UNION ALL
  SELECT 'passenger_en_feed' AS feed, drop_date, 'gender' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE gender IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT gender) AS BIGINT) AS distinct_count, CAST(max(length(gender)) AS INTEGER) AS max_length FROM passenger_en_feed GROUP BY drop_date
  UNION ALL
  SELECT 'passenger_en_feed' AS feed, drop_date, 'nationality' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE nationality IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT nationality) AS BIGINT) AS distinct_count, CAST(max(length(nationality)) AS INTEGER) AS max_length FROM passenger_en_feed GROUP BY drop_date
  UNION ALL
  SELECT 'passenger_en_feed' AS feed, drop_date, 'email' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT email) AS BIGINT) AS distinct_count, CAST(max(length(email)) AS INTEGER) AS max_length FROM passenger_en_feed GROUP BY drop_date
  UNION ALL
  SELECT 'passenger_en_feed' AS feed, drop_date, 'birth_date' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE birth_date IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT birth_date) AS BIGINT) AS distinct_count, CAST(max(length(birth_date)) AS INTEGER) AS max_length FROM passenger_en_feed GROUP BY drop_date
  UNION ALL
  SELECT 'passenger_en_feed' AS feed, drop_date, 'signup_date' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE signup_date IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT signup_date) AS BIGINT) AS distinct_count, CAST(max(length(signup_date)) AS INTEGER) AS max_length FROM passenger_en_feed GROUP BY drop_date
  UNION ALL
  SELECT 'passenger_fr_feed' AS feed, drop_date, 'id_passager' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE id_passager IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT id_passager) AS BIGINT) AS distinct_count, CAST(max(length(id_passager)) AS INTEGER) AS max_length FROM passenger_fr_feed GROUP BY drop_date
  UNION ALL
  SELECT 'passenger_fr_feed' AS feed, drop_date, 'prenom' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE prenom IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT prenom) AS BIGINT) AS distinct_count, CAST(max(length(prenom)) AS INTEGER) AS max_length FROM passenger_fr_feed GROUP BY drop_date
  UNION ALL
  SELECT 'passenger_fr_feed' AS feed, drop_date, 'nom' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE nom IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT nom) AS BIGINT) AS distinct_count, CAST(max(length(nom)) AS INTEGER) AS max_length FROM passenger_fr_feed GROUP BY drop_date
  UNION ALL
  SELECT 'passenger_fr_feed' AS feed, drop_date, 'genre' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE genre IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT genre) AS BIGINT) AS distinct_count, CAST(max(length(genre)) AS INTEGER) AS max_length FROM passenger_fr_feed GROUP BY drop_date
  UNION ALL
  SELECT 'passenger_fr_feed' AS feed, drop_date, 'nationalite' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE nationalite IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT nationalite) AS BIGINT) AS distinct_count, CAST(max(length(nationalite)) AS INTEGER) AS max_length FROM passenger_fr_feed GROUP BY drop_date
  UNION ALL
  SELECT 'passenger_fr_feed' AS feed, drop_date, 'email' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT email) AS BIGINT) AS distinct_count, CAST(max(length(email)) AS INTEGER) AS max_length FROM passenger_fr_feed GROUP BY drop_date
  UNION ALL
  SELECT 'passenger_fr_feed' AS feed, drop_date, 'date_naissance' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE date_naissance IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT date_naissance) AS BIGINT) AS distinct_count, CAST(max(length(date_naissance)) AS INTEGER) AS max_length FROM passenger_fr_feed GROUP BY drop_date
  UNION ALL
  SELECT 'passenger_fr_feed' AS feed, drop_date, 'date_inscription' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE date_inscription IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT date_inscription) AS BIGINT) AS distinct_count, CAST(max(length(date_inscription)) AS INTEGER) AS max_length FROM passenger_fr_feed GROUP BY drop_date
  UNION ALL
  SELECT 'booking_feed' AS feed, drop_date, 'booking_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE booking_id IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT booking_id) AS BIGINT) AS distinct_count, CAST(max(length(booking_id)) AS INTEGER) AS max_length FROM booking_feed GROUP BY drop_date
  UNION ALL
  SELECT 'booking_feed' AS feed, drop_date, 'passenger_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE passenger_id IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT passenger_id) AS BIGINT) AS distinct_count, CAST(max(length(passenger_id)) AS INTEGER) AS max_length FROM booking_feed GROUP BY drop_date
  UNION ALL
  SELECT 'booking_feed' AS feed, drop_date, 'flight_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE flight_id IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT flight_id) AS BIGINT) AS distinct_count, CAST(max(length(flight_id)) AS INTEGER) AS max_length FROM booking_feed GROUP BY drop_date
  UNION ALL
  SELECT 'booking_feed' AS feed, drop_date, 'airport_id' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE airport_id IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT airport_id) AS BIGINT) AS distinct_count, CAST(max(length(airport_id)) AS INTEGER) AS max_length FROM booking_feed GROUP BY drop_date
  UNION ALL
  SELECT 'booking_feed' AS feed, drop_date, 'seat_class' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE seat_class IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT seat_class) AS BIGINT) AS distinct_count, CAST(max(length(seat_class)) AS INTEGER) AS max_length FROM booking_feed GROUP BY drop_date
  UNION ALL
  SELECT 'booking_feed' AS feed, drop_date, 'amount' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE amount IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT amount) AS BIGINT) AS distinct_count, CAST(max(length(amount)) AS INTEGER) AS max_length FROM booking_feed GROUP BY drop_date
  UNION ALL
  SELECT 'booking_feed' AS feed, drop_date, 'currency' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE currency IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT currency) AS BIGINT) AS distinct_count, CAST(max(length(currency)) AS INTEGER) AS max_length FROM booking_feed GROUP BY drop_date
  UNION ALL
  SELECT 'booking_feed' AS feed, drop_date, 'booking_date' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE booking_date IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT booking_date) AS BIGINT) AS distinct_count, CAST(max(length(booking_date)) AS INTEGER) AS max_length FROM booking_feed GROUP BY drop_date
  UNION ALL
  SELECT 'booking_feed' AS feed, drop_date, 'booking_channel' AS column_name, CAST(count(*) AS BIGINT) AS row_count, CAST(count(*) FILTER (WHERE booking_channel IS NULL) AS BIGINT) AS null_count, CAST(count(DISTINCT booking_channel) AS BIGINT) AS distinct_count, CAST(max(length(booking_channel)) AS INTEGER) AS max_length FROM booking_feed GROUP BY drop_date
