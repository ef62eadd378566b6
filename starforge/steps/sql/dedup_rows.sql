SELECT * EXCLUDE (row_no), min(row_no) AS row_no FROM raw_geolocation GROUP BY ALL
