SELECT * FROM profile_warehouse
