SELECT * FROM dim_flight
