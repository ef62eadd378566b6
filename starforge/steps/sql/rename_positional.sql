SELECT * FROM raw_geolocation AS points(row_no, zip, latitude, longitude, city, state)
