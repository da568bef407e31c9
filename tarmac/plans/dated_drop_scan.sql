SELECT drop_date, file_name, booking_id, passenger_id, flight_id, airport_id, seat_class, amount, currency,
       booking_date, booking_channel
FROM booking_feed
WHERE drop_date = DATE '2025-09-15'
