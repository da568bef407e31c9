SELECT b.booking_id, b.flight_id, b.airport_id AS booking_airport_id, f.origin_airport_id AS flight_origin_airport_id
FROM silver_bookings AS b JOIN flights AS f ON b.flight_id = f.flight_id
WHERE b.airport_id IS DISTINCT FROM f.origin_airport_id
