SELECT nationality, source_system, count(*) AS august_passengers,
       count(*) FILTER (WHERE NOT EXISTS (
         SELECT 1 FROM fact AS s WHERE s.passenger_id = p.passenger_id
           AND s.booking_date BETWEEN DATE '2025-09-01' AND DATE '2025-09-30')) AS churned_passengers,
       churned_passengers / august_passengers AS churn_rate
FROM passengers AS p
WHERE passenger_id IN (
  SELECT passenger_id FROM fact WHERE booking_date BETWEEN DATE '2025-08-01' AND DATE '2025-08-31')
GROUP BY 1, 2
