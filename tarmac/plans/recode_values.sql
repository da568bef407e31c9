SELECT drop_date, id_passager AS passenger_id,
       CASE genre WHEN 'Homme' THEN 'Male' WHEN 'Femme' THEN 'Female' ELSE genre END AS gender
FROM passenger_fr_feed
