WITH routed AS (
    SELECT f.*, 2 * 6371 * asin(sqrt(sin(radians(b.latitude - a.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2)) AS km
    FROM fact_order_item f
    JOIN dim_seller s USING (seller_sk)
    JOIN dim_customer c USING (customer_sk)
    LEFT JOIN zip_centroids a ON a.zip = s.zip::BIGINT
    LEFT JOIN zip_centroids b ON b.zip = c.zip::BIGINT
)
SELECT (floor(km / 250) * 250)::INT AS from_km, count(*) AS items, avg(km) AS mean_km,
       avg(freight_value) AS mean_freight, avg(is_late) FILTER (delay_days IS NOT NULL) AS late_share
FROM routed
GROUP BY ALL
