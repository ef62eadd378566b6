SELECT row_number() OVER (ORDER BY min(row_no))::INT AS seller_sk, seller_id, zip::VARCHAR AS zip, city, state
FROM raw_sellers
GROUP BY seller_id, zip, city, state
