SELECT drop_date, booking_id, passenger_id, flight_id, airport_id, seat_class, amount, currency, booking_date,
       booking_channel
FROM booking_rows
