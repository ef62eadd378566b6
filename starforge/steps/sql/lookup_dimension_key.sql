SELECT customer_id, row_no, customer_sk FROM raw_orders JOIN dim_customer USING (customer_id)
