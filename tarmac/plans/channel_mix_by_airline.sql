SELECT f.airline,
       CAST(count(*) FILTER (WHERE b.booking_channel = 'web') AS BIGINT) AS web,
       CAST(count(*) FILTER (WHERE b.booking_channel = 'mobile') AS BIGINT) AS mobile,
       CAST(count(*) FILTER (WHERE b.booking_channel = 'agency') AS BIGINT) AS agency,
       CAST(count(*) FILTER (WHERE b.booking_channel = 'call_center') AS BIGINT) AS call_center,
       CAST(count(*) FILTER (WHERE b.booking_channel IS NULL
                             OR b.booking_channel NOT IN ('web', 'mobile', 'agency', 'call_center')) AS BIGINT)
         AS other_channel,
       CAST(count(*) AS BIGINT) AS total
FROM fact AS b LEFT JOIN flights AS f ON b.flight_id = f.flight_id
GROUP BY 1
