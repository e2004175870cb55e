-- Credit weight against the role's baseline of the previous year.
SELECT c.imdb_name_id, c.imdb_title_id, c.category, c.name, c.year, c.date_published, c.success_flag,
       c.movie_num, c.num_success, c.prior_success_rate, b.avg_pct_success, b.avg_std_success,
       CASE WHEN c.prior_success_rate IS NULL OR b.avg_std_success < 1e-9 THEN 0.0
            ELSE (c.prior_success_rate - b.avg_pct_success) / b.avg_std_success END AS success_weight
FROM career_history c
JOIN role_success_baseline b ON b.category = c.category AND b.year = c.year - 1
WHERE c.category NOT IN ('self', 'archive_footage')
