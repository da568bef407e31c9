SELECT strftime(b.booking_date, '%Y-%m') AS month, b.airport_id, f.airline, count(*) AS nb_bookings,
       count(*) / sum(count(*)) OVER (PARTITION BY strftime(b.booking_date, '%Y-%m'), b.airport_id) AS share
FROM fact AS b LEFT JOIN flights AS f ON b.flight_id = f.flight_id
GROUP BY 1, 2, 3
