WITH answers AS (
    SELECT request_no, CASE WHEN json_valid(body) THEN json_extract(body, '$.rates[*]') END AS rates FROM fx_payloads
), elements AS (
    SELECT request_no, generate_subscripts(rates, 1)::INT AS position, unnest(rates) AS element FROM answers
)
SELECT request_no, position,
       CASE WHEN json_type(element, '$.no') NOT IN ('OBJECT', 'ARRAY') THEN element ->> 'no' END AS quote_no,
       CASE WHEN regexp_full_match(element ->> 'effectiveDate', '\d{4}-\d{2}-\d{2}')
            THEN try_cast(element ->> 'effectiveDate' AS DATE) END AS effective_date,
       CASE WHEN json_type(element, '$.mid') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                 AND isfinite(try_cast(element ->> 'mid' AS DOUBLE))
            THEN (element ->> 'mid')::DOUBLE END AS mid
FROM elements
