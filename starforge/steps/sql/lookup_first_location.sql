SELECT customer_sk, geo_sk FROM location_match_repair WHERE match_level = 'exact'
