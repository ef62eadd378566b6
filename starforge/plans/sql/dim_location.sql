SELECT row_number() OVER (ORDER BY min(row_no))::INT AS geo_sk, zip, lat AS latitude, lng AS longitude, city, state
FROM raw_geolocation
GROUP BY zip, lat, lng, city, state
