, h AS (
  SELECT passenger_id, drop_date, first_name, last_name, gender, nationality, email, birth_date, signup_date, source_system, lag(drop_date) OVER w AS prev_drop, lag(first_name) OVER w AS p_first_name, lag(last_name) OVER w AS p_last_name, lag(gender) OVER w AS p_gender, lag(nationality) OVER w AS p_nationality, lag(email) OVER w AS p_email, lag(birth_date) OVER w AS p_birth_date, lag(signup_date) OVER w AS p_signup_date, lag(source_system) OVER w AS p_source_system
  FROM passenger_rows
  WINDOW w AS (PARTITION BY passenger_id ORDER BY drop_date)
),
v AS (
  SELECT *, sum(CASE WHEN prev_drop IS NULL OR prev_drop < drop_date - 1 OR first_name IS DISTINCT FROM p_first_name OR last_name IS DISTINCT FROM p_last_name OR gender IS DISTINCT FROM p_gender OR nationality IS DISTINCT FROM p_nationality OR email IS DISTINCT FROM p_email OR birth_date IS DISTINCT FROM p_birth_date OR signup_date IS DISTINCT FROM p_signup_date OR source_system IS DISTINCT FROM p_source_system THEN 1 ELSE 0 END)
              OVER (PARTITION BY passenger_id ORDER BY drop_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
  FROM h
)
SELECT passenger_id, any_value(first_name) AS first_name, any_value(last_name) AS last_name, any_value(gender) AS gender, any_value(nationality) AS nationality, any_value(email) AS email, any_value(birth_date) AS birth_date, any_value(signup_date) AS signup_date, any_value(source_system) AS source_system, min(drop_date) AS valid_from,
       CASE WHEN max(drop_date) < DATE '2025-09-30' THEN max(drop_date) + 1 END AS valid_to,
       max(drop_date) = DATE '2025-09-30' AS is_current
FROM v
GROUP BY passenger_id, version
