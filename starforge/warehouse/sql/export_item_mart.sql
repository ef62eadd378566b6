SELECT order_item_sk, order_id, d.date, year, month, season, status, customer_id, c.state AS customer_state,
       latitude, longitude, product_id, category_en, seller_id, s.state AS seller_state, rate,
       price_brl, price_pln, price_brl_real, freight_value, delay_days
FROM fact_order_item
JOIN dim_date d USING (time_sk)
JOIN dim_fx USING (fx_sk)
JOIN dim_order_status USING (status_sk)
JOIN dim_customer c USING (customer_sk)
JOIN dim_location USING (geo_sk)
JOIN dim_product USING (product_sk)
JOIN dim_seller s USING (seller_sk)
