SELECT customer_sk, customer_id,
       CASE WHEN l.zip IS NULL THEN 'none'
            WHEN l.city = c.city AND l.state = c.state THEN 'exact'
            WHEN trim(lower(strip_accents(l.city)), ' ') = trim(lower(strip_accents(c.city)), ' ')
             AND trim(lower(strip_accents(l.state)), ' ') = trim(lower(strip_accents(c.state)), ' ') THEN 'folded'
            ELSE 'zip' END AS match_level,
       geo_sk
FROM dim_customer c LEFT JOIN dim_location l ON l.zip = c.zip::BIGINT
QUALIFY row_number() OVER (PARTITION BY customer_sk ORDER BY match_level, geo_sk) = 1
