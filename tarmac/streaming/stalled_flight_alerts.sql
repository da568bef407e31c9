-- For each listing of a flight: since when it has been quiet by that drop; the first listing five days on raises the alert.
, first_listed AS (SELECT flight_id, min(drop_date) AS listed_on FROM flight_rows GROUP BY 1),
quiet AS (
  SELECT f.flight_id, f.drop_date, f.flight_date, greatest(any_value(l.listed_on), max(b.booking_date)) AS quiet_since
  FROM flight_rows AS f JOIN first_listed AS l USING (flight_id)
  LEFT JOIN silver_bookings AS b ON b.flight_id = f.flight_id AND b.first_drop <= f.drop_date
  GROUP BY 1, 2, 3
)
SELECT flight_id, quiet_since, min(drop_date) AS alert_date
FROM quiet
WHERE drop_date >= quiet_since + 5 AND flight_date > drop_date
GROUP BY 1, 2
