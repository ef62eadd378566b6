SELECT * REPLACE (zip::INT AS zip)
FROM dim_location ANTI JOIN quarantine_rows ON table_name = 'dim_location' AND sk = geo_sk
