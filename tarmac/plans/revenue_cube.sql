SELECT currency, seat_class, booking_channel,
       CAST(grouping(currency, seat_class, booking_channel) AS BIGINT) AS grouping_id,
       CAST(count(*) AS BIGINT) AS nb_bookings, CAST(sum(eur) AS DOUBLE) AS revenue_eur
FROM fact
GROUP BY CUBE (currency, seat_class, booking_channel)
