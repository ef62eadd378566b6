WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, doc_id, lower(source) AS host, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(body, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), windows AS (
    SELECT row_id, unnest(range(1, len(words) - 1)) AS start,
           unnest(list_zip(words[1:-3], words[2:-2], words[3:])) AS gram
    FROM texts WHERE len(words) >= 3
), repeats AS (
    SELECT row_id, count(DISTINCT start + step) AS n_repeat_words
    FROM (SELECT * FROM windows QUALIFY count(*) OVER (PARTITION BY row_id, gram) > 1), range(3) AS steps(step)
    GROUP BY row_id
), measured AS (
    SELECT doc_id, host, len(words) AS n_words,
           length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
           len(regexp_extract_all(body, '\p{Lu}')) AS n_capitals,
           len(lines) AS n_lines, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
           coalesce(n_repeat_words, 0) AS n_repeat_words
    FROM texts LEFT JOIN repeats USING (row_id)
), ruled AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words < 50 THEN 'short' END,
        CASE WHEN 100 * n_repeat_words > 50 * n_words THEN 'repetitive' END,
        CASE WHEN 100 * n_symbols > 20 * n_words THEN 'symbols' END,
        CASE WHEN 100 * n_dup_lines > 50 * n_lines THEN 'repeated_lines' END,
        CASE WHEN 100 * n_capitals > 40 * word_chars THEN 'shouting' END) AS failed_rules
    FROM measured
), hosts AS (
    SELECT host, count(*)::DOUBLE AS n, count(*) FILTER (failed_rules != '')::DOUBLE AS failures
    FROM ruled WHERE host IS NOT NULL GROUP BY host
), centred AS (
    SELECT *, sum(failures) OVER () / sum(n) OVER () AS mean, count(*) OVER () - 1 AS freedom FROM hosts
), correlated AS (
    SELECT *, (sum(n * pow(failures / n - mean, 2)) OVER () / nullif(mean * (1 - mean), 0) - freedom)
              / nullif(sum(n) OVER () - sum(n * n) OVER () / sum(n) OVER () - freedom, 0) AS correlation
    FROM centred
), verdicts AS (
    SELECT host, CASE WHEN correlation > 0 THEN least(greatest(1 / correlation - 1, 2), 10000) ELSE 10000 END AS strength,
           (failures + mean * strength) / (n + strength) AS host_failure_rate,
           1 - host_failure_rate < 0.5 * (1 - mean) AS blocked
    FROM correlated
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
       failed_rules = '' AND NOT coalesce(blocked, false) AS kept,
       failed_rules, host_failure_rate, coalesce(blocked, false) AS host_blocked
FROM ruled LEFT JOIN verdicts USING (host)
