SELECT drop_date, passenger_id, first_name, last_name, gender, nationality, email, birth_date, signup_date,
       source_system
FROM passenger_rows
