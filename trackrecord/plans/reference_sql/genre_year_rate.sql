-- Successes, titles and success fraction per year and exact genre list.
SELECT year, genre, CAST(sum(success_flag) AS BIGINT) AS num_success, count(*) AS num_movies,
       sum(success_flag) / count(*) AS genre_success_rate
FROM clean_titles GROUP BY year, genre
