SELECT drop_date, id_passager AS passenger_id, prenom AS first_name, nom AS last_name, genre AS gender,
       nationalite AS nationality, email, date_naissance AS birth_date, date_inscription AS signup_date
FROM passenger_fr_feed
