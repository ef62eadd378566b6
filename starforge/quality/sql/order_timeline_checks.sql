SELECT * FROM (
    SELECT row_no, unnest([
        if(order_purchase_timestamp IS NULL, 'no_purchase_time', NULL),
        if(order_status = 'delivered' AND order_delivered_customer_date IS NULL, 'delivered_without_time', NULL),
        if(order_status IS DISTINCT FROM 'delivered' AND order_delivered_customer_date IS NOT NULL,
           'time_without_delivered', NULL),
        if(order_delivered_customer_date < order_purchase_timestamp, 'delivered_before_purchase', NULL),
        if(order_estimated_delivery_date::DATE < order_purchase_timestamp::DATE, 'estimate_before_purchase', NULL),
        if(EXISTS (SELECT 1 FROM raw_reviews r
                   WHERE r.order_id = o.order_id AND review_creation_date::DATE < order_purchase_timestamp::DATE),
           'review_before_purchase', NULL)
    ]) AS rule, order_id
    FROM raw_orders o
)
WHERE rule IS NOT NULL
