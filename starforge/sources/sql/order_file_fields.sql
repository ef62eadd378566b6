-- Every field of every order file. Record 0 is the header.
WITH lines AS (
    SELECT file_no, exported_at,
           [line FOR line IN regexp_extract_all(regexp_replace(content, '^\x{FEFF}', ''), '("[^"]*"|[^"\n])+\n?')
            IF line != chr(13) || chr(10)] AS lines
    FROM order_files
), records AS (
    SELECT file_no, exported_at, generate_subscripts(lines, 1)::INT - 1 AS record_no,
           regexp_extract_all(regexp_replace(unnest(lines), '\r?\n$', '') || ',', '((?:"[^"]*"|[^",])*),', 1) AS fields
    FROM lines
), fields AS (
    SELECT * EXCLUDE (fields), len(fields) AS width, generate_subscripts(fields, 1) AS place, unnest(fields) AS field
    FROM records
)
SELECT * EXCLUDE (field), if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field) AS text,
       if(text IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN'), NULL, text) AS value
FROM fields
