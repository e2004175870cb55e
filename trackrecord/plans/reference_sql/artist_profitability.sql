-- Lifetime gross, budget and return of the sums per person and role over clean titles.
SELECT n.imdb_name_id, p.name, p.birth_name, n.category,
       CAST(sum(t.worldwide_gross_income) AS BIGINT) AS worldwide_gross_income,
       CAST(sum(t.budget) AS BIGINT) AS budget,
       100.0 * (sum(t.worldwide_gross_income) - sum(t.budget)) / sum(t.budget) AS pct_profitable
FROM normalize_credits n
JOIN clean_titles t ON t.imdb_title_id = n.imdb_title_id
JOIN names p ON p.imdb_name_id = n.imdb_name_id
GROUP BY n.imdb_name_id, p.name, p.birth_name, n.category
