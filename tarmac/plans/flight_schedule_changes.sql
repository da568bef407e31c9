, h AS (
  SELECT flight_id, drop_date, departure_time AS dep, arrival_time AS arr,
         lag(drop_date) OVER w AS prev_drop, lag(departure_time) OVER w AS old_dep,
         lag(arrival_time) OVER w AS old_arr
  FROM flight_rows
  WINDOW w AS (PARTITION BY flight_id ORDER BY drop_date)
)
SELECT flight_id, drop_date, prev_drop AS previous_drop_date, old_dep AS old_departure_time,
       dep AS new_departure_time, old_arr AS old_arrival_time, arr AS new_arrival_time
FROM h
WHERE prev_drop IS NOT NULL AND (dep IS DISTINCT FROM old_dep OR arr IS DISTINCT FROM old_arr)
