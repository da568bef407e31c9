SELECT drop_date, passenger_id, first_name, last_name, gender, nationality, email, birth_date, signup_date,
       'EN' AS source_system
FROM passenger_en_feed
UNION ALL
SELECT drop_date, id_passager, prenom, nom, genre, nationalite, email, date_naissance, date_inscription, 'FR'
FROM passenger_fr_feed
