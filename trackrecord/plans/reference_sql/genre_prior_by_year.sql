-- Each genre's yearly rate with the plain mean over its earlier years.
SELECT genre, year, genre_success_rate,
       avg(genre_success_rate) OVER (PARTITION BY genre ORDER BY year
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_rate
FROM genre_year_rate
