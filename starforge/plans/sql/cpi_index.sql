WITH factors AS (
    SELECT strptime(period, '%m/%Y')::DATE AS month, 1 + pct / 100 AS factor FROM inflation
), listed AS (
    SELECT *, list(coalesce(factor, 1)) OVER (ORDER BY month) AS so_far FROM factors
), chained AS (
    SELECT month, factor, CASE WHEN factor IS NOT NULL THEN list_reduce(so_far, lambda a, b: a * b) END AS cpi
    FROM listed
)
SELECT *, (SELECT cpi FROM chained ORDER BY month DESC LIMIT 1) AS base FROM chained
