SELECT drop_date, passenger_id, source_system, birth_date, signup_date FROM passenger_rows
