WITH per_column AS (
    SELECT dimension, natural_id, name, count(*) AS versions, min(sk) AS first_sk, max(sk) AS last_sk
    FROM (SELECT *, unnest(json_keys(cells)) AS name FROM dimension_members)
    WHERE natural_id IS NOT NULL AND NOT ends_with(name, '_sk')
    GROUP BY ALL
    HAVING count(DISTINCT [json_extract_string(cells, '$.' || name)]) > 1
)
SELECT dimension, natural_id, versions, first_sk, last_sk, string_agg(name, ',' ORDER BY name) AS differing,
       coalesce(referring_rows, 0) AS referring_rows
FROM per_column LEFT JOIN referred_members USING (dimension, natural_id)
GROUP BY ALL
