-- US titles since 1979 with a dollar budget of at least 2,000,000 and a US gross, labelled at 100 percent.
SELECT imdb_title_id, title, original_title, CAST(year_v AS INTEGER) AS year, date_published, genre,
       CASE WHEN regexp_full_match(duration, '[0-9]+') THEN TRY_CAST(duration AS INTEGER) END AS duration,
       country, language, director, writer, production_company, actors,
       TRY_CAST(avg_vote AS DOUBLE) AS avg_vote,
       CASE WHEN regexp_full_match(votes, '[0-9]+') THEN TRY_CAST(votes AS INTEGER) END AS votes,
       budget_v AS budget, usa_v AS usa_gross_income, ww_v AS worldwide_gross_income,
       100.0 * (ww_v - budget_v) / budget_v AS pct_profitable,
       TRY_CAST(metascore AS DOUBLE) AS metascore,
       TRY_CAST(reviews_from_users AS DOUBLE) AS reviews_from_users,
       TRY_CAST(reviews_from_critics AS DOUBLE) AS reviews_from_critics,
       CASE WHEN CAST(ww_v AS HUGEINT) * 100 >= CAST(budget_v AS HUGEINT) * 200 THEN 1 ELSE 0 END AS success_flag
FROM (
    SELECT *,
           CASE WHEN regexp_full_match(year, '[0-9]+') THEN TRY_CAST(year AS BIGINT) ELSE 0 END AS year_v,
           CASE WHEN regexp_full_match(substr(budget, 3), '[0-9]+') THEN TRY_CAST(substr(budget, 3) AS BIGINT) ELSE 0 END AS budget_v,
           CASE WHEN regexp_full_match(substr(usa_gross_income, 3), '[0-9]+') THEN TRY_CAST(substr(usa_gross_income, 3) AS BIGINT) ELSE 0 END AS usa_v,
           CASE WHEN regexp_full_match(substr(worlwide_gross_income, 3), '[0-9]+') THEN TRY_CAST(substr(worlwide_gross_income, 3) AS BIGINT) ELSE 0 END AS ww_v
    FROM movies
) m
WHERE coalesce(country, '') <> '' AND contains(lower(country), 'us')
  AND coalesce(usa_gross_income, '') <> ''
  AND coalesce(budget, '') <> '' AND starts_with(budget, '$')
  AND budget_v <> 0 AND budget_v >= 2000000 AND year_v >= 1979
