SELECT f.airline, CAST(count(*) AS BIGINT) AS nb_bookings,
       avg(f.flight_date - b.booking_date) AS avg_lead_days,
       CAST(min(f.flight_date - b.booking_date) AS INTEGER) AS min_lead_days,
       CAST(max(f.flight_date - b.booking_date) AS INTEGER) AS max_lead_days,
       CAST(count(*) FILTER (WHERE f.flight_date - b.booking_date < 0) AS BIGINT) AS negative_leads
FROM fact AS b JOIN flights AS f ON b.flight_id = f.flight_id
GROUP BY 1
