-- Pairs of people with two or more clean titles in common, and the sums over those titles.
SELECT a.imdb_name_id AS person_a, b.imdb_name_id AS person_b, a.name AS name_a, b.name AS name_b,
       count(*) AS n_titles, CAST(sum(t.success_flag) AS BIGINT) AS num_success,
       CAST(sum(t.worldwide_gross_income) AS BIGINT) AS worldwide_gross_income, CAST(sum(t.budget) AS BIGINT) AS budget,
       100.0 * (sum(t.worldwide_gross_income) - sum(t.budget)) / sum(t.budget) AS pct_profitable
FROM (SELECT DISTINCT imdb_title_id, imdb_name_id, name FROM career_history) a
JOIN (SELECT DISTINCT imdb_title_id, imdb_name_id, name FROM career_history) b
  ON a.imdb_title_id = b.imdb_title_id AND a.imdb_name_id < b.imdb_name_id
JOIN clean_titles t ON t.imdb_title_id = a.imdb_title_id
GROUP BY a.imdb_name_id, b.imdb_name_id, a.name, b.name
HAVING count(*) >= 2
