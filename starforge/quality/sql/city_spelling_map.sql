WITH spellings AS (
    SELECT zip, city, count(*) AS uses, trim(lower(strip_accents(city)), ' ') AS folded
    FROM (SELECT zip, city FROM raw_geolocation
          UNION ALL SELECT zip, city FROM raw_customers
          UNION ALL SELECT zip, city FROM raw_sellers)
    WHERE zip IS NOT NULL AND city IS NOT NULL
    GROUP BY zip, city
), shortened AS (
    SELECT *, [left(folded, i) || substr(folded, i + 2) FOR i IN range(length(folded))] AS less_one FROM spellings
)
SELECT zip, a.city, a.uses, first(b.city ORDER BY b.uses DESC, b.city) AS usual_city
FROM shortened a JOIN shortened b USING (zip)
WHERE a.folded = b.folded OR list_contains(a.less_one, b.folded) OR list_contains(b.less_one, a.folded)
   OR list_contains([pair[1] = pair[2] FOR pair IN list_zip(a.less_one, b.less_one)], true)
GROUP BY ALL
