SELECT * FROM dim_passenger
