-- Every combination of an item with its order rows and dimension rows, numbered in order.
SELECT row_number() OVER (ORDER BY i.row_no, o.row_no, customer_sk, product_sk, seller_sk) AS match_no,
       i.row_no, i.order_id, order_item_id, customer_sk, product_sk, seller_sk, time_sk, geo_sk, fx_sk, status_sk,
       round_even(price * 100, 0) / 100 AS price_brl, freight_value, rate, cpi, status,
       epoch_us(order_delivered_customer_date) - epoch_us(order_estimated_delivery_date) AS delay_us
FROM raw_order_items i
JOIN raw_orders o USING (order_id)
JOIN dim_customer c USING (customer_id)
JOIN dim_product USING (product_id)
JOIN dim_seller USING (seller_id)
JOIN dim_order_status ON status = order_status
JOIN (SELECT zip, city, state, min(geo_sk) AS geo_sk FROM dim_location GROUP BY ALL) l
  ON l.zip::VARCHAR = c.zip AND l.city = c.city AND l.state = c.state
JOIN dim_date d ON d.date = order_purchase_timestamp::DATE
JOIN dim_fx x ON x.date = d.date
LEFT JOIN cpi_index p ON p.month = date_trunc('month', d.date)
