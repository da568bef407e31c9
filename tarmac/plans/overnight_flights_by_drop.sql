SELECT drop_date, CAST(count(*) AS BIGINT) AS flights,
       CAST(count(*) FILTER (WHERE CAST(arrival_time AS TIME) < CAST(departure_time AS TIME)) AS BIGINT) AS overnight,
       CAST(count(*) FILTER (WHERE departure_time IS NULL OR arrival_time IS NULL) AS BIGINT) AS unknown_time
FROM flight_rows
GROUP BY 1
