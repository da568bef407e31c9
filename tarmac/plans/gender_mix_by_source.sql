SELECT source_system, gender, CAST(count(*) AS BIGINT) AS passengers
FROM passengers
GROUP BY 1, 2
