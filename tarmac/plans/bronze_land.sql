SELECT file_name, regexp_extract(file_name, '([^/]+?)(_\d{4}-\d{2}-\d{2})?\.csv$', 1) AS feed,
       drop_date, CAST(count(*) AS BIGINT) AS row_count
FROM (SELECT file_name, drop_date FROM airport_feed UNION ALL SELECT file_name, drop_date FROM flight_feed
      UNION ALL SELECT file_name, drop_date FROM passenger_en_feed UNION ALL SELECT file_name, drop_date FROM passenger_fr_feed
      UNION ALL SELECT file_name, drop_date FROM booking_feed) AS f
GROUP BY 1, 2, 3
