SELECT min(moment)::DATE AS "first", max(moment)::DATE AS "last"
FROM (SELECT order_purchase_timestamp AS moment FROM raw_orders UNION ALL SELECT review_creation_date FROM raw_reviews)
