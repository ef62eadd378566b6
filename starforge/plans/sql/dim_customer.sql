SELECT row_number() OVER (ORDER BY min(row_no))::INT AS customer_sk, customer_id, zip::VARCHAR AS zip, city, state
FROM raw_customers
GROUP BY customer_id, zip, city, state
