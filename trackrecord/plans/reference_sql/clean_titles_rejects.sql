-- Raw titles the cleaning drops, counted by the first rule they fail; every rule listed.
SELECT r.reason, CAST(coalesce(c.n, 0) AS BIGINT) AS n
FROM (VALUES (1, 'not_us'), (2, 'no_us_gross'), (3, 'no_budget'), (4, 'not_dollar'),
             (5, 'zero_budget'), (6, 'before_1979'), (7, 'small_budget')) AS r(ord, reason)
LEFT JOIN (
    SELECT reason, count(*) AS n FROM (
        SELECT CASE
            WHEN coalesce(country, '') = '' OR NOT contains(lower(country), 'us') THEN 'not_us'
            WHEN coalesce(usa_gross_income, '') = '' THEN 'no_us_gross'
            WHEN coalesce(budget, '') = '' THEN 'no_budget'
            WHEN NOT starts_with(budget, '$') THEN 'not_dollar'
            WHEN budget_v = 0 THEN 'zero_budget'
            WHEN year_v < 1979 THEN 'before_1979'
            WHEN budget_v < 2000000 THEN 'small_budget'
        END AS reason
        FROM (
            SELECT *,
                   CASE WHEN regexp_full_match(year, '[0-9]+') THEN TRY_CAST(year AS BIGINT) ELSE 0 END AS year_v,
                   CASE WHEN regexp_full_match(substr(budget, 3), '[0-9]+') THEN TRY_CAST(substr(budget, 3) AS BIGINT) ELSE 0 END AS budget_v
            FROM movies
        ) m
    ) x WHERE reason IS NOT NULL GROUP BY reason
) c ON c.reason = r.reason
ORDER BY r.ord
