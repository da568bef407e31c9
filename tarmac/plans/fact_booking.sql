SELECT booking_id, booking_date, passenger_id, flight_id, airport_id, currency, seat_class,
       booking_channel, amount, CAST(eur AS DOUBLE) AS amount_eur,
       first_drop + INTERVAL 6 HOUR AS insert_timestamp, first_drop + INTERVAL 6 HOUR AS update_timestamp
FROM fact
