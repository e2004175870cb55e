-- Successes, titles and success fraction per year and exact company text, missing as ''.
SELECT year, coalesce(production_company, '') AS production_company,
       CAST(sum(success_flag) AS BIGINT) AS num_success, count(*) AS num_movies,
       sum(success_flag) / count(*) AS prod_co_success_rate
FROM clean_titles GROUP BY year, coalesce(production_company, '')
