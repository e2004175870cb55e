-- Mean of the genre's yearly rate over the genre's titles before this one in (year, id) order.
SELECT t.imdb_title_id, t.year, t.genre,
       coalesce(avg(r.genre_success_rate) OVER (PARTITION BY t.genre ORDER BY t.year, t.imdb_title_id
                                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS genre_weight
FROM clean_titles t JOIN genre_year_rate r ON r.genre = t.genre AND r.year = t.year
