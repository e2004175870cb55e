-- Each person's credits on clean titles in (date, title, role) order, with running success counts and rates.
SELECT imdb_name_id, imdb_title_id, category, name, year, date_published, success_flag,
       CAST(movie_num AS INTEGER) AS movie_num, CAST(num_success AS BIGINT) AS num_success, success_rate,
       avg(success_rate) OVER (PARTITION BY imdb_name_id ORDER BY date_published, imdb_title_id, category
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_success_rate
FROM (
    SELECT *, 100.0 * num_success / movie_num AS success_rate FROM (
        SELECT n.imdb_name_id, n.imdb_title_id, n.category, p.name, t.year, t.date_published, t.success_flag,
               row_number() OVER (PARTITION BY n.imdb_name_id ORDER BY t.date_published, n.imdb_title_id, n.category) AS movie_num,
               sum(t.success_flag) OVER (PARTITION BY n.imdb_name_id ORDER BY t.date_published
                                         RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS num_success
        FROM normalize_credits n
        JOIN clean_titles t ON t.imdb_title_id = n.imdb_title_id
        JOIN names p ON p.imdb_name_id = n.imdb_name_id
    ) o
) r
