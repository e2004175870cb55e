-- Each production company text with the most used text equal to it but for case, accents and outer spaces.
SELECT production_company,
       first_value(production_company) OVER (PARTITION BY letters ORDER BY n_titles DESC, production_company
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS company,
       n_titles, count(*) OVER (PARTITION BY letters) AS n_spellings
FROM (
    SELECT production_company, strip_accents(lower(trim(production_company, ' '))) AS letters, count(*) AS n_titles
    FROM movies
    WHERE trim(production_company, ' ') <> ''
    GROUP BY production_company
) t
