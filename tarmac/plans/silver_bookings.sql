SELECT booking_id, passenger_id, flight_id, airport_id, seat_class, amount, currency, booking_date,
       booking_channel, first_drop + INTERVAL 6 HOUR AS insert_timestamp, first_drop + INTERVAL 6 HOUR AS update_timestamp
FROM silver_bookings
