SELECT row_number() OVER (ORDER BY min(row_no))::INT AS customer_sk, customer_id, zip::VARCHAR AS zip, city, state,
       min(delivery) AS delivery
FROM (SELECT *, if(row_number() OVER (ORDER BY row_no) <= count(*) OVER () // 2, 1, 2) AS delivery FROM raw_customers)
GROUP BY customer_id, zip, city, state
