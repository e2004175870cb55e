-- Each title's ratings, and per role the mean over its people of the mean vote of their earlier titles.
SELECT f.imdb_title_id, f.year, f.success_flag, r.weighted_average_vote, r.us_voters_rating, r.non_us_voters_rating,
       t.actor_rating, t.director_rating, t.writer_rating, t.composer_rating, t.producer_rating
FROM feature_table f
LEFT JOIN ratings r ON r.imdb_title_id = f.imdb_title_id
LEFT JOIN (
    SELECT c.imdb_title_id,
           avg(e.record) FILTER (c.category = 'actor') AS actor_rating,
           avg(e.record) FILTER (c.category = 'director') AS director_rating,
           avg(e.record) FILTER (c.category = 'writer') AS writer_rating,
           avg(e.record) FILTER (c.category = 'composer') AS composer_rating,
           avg(e.record) FILTER (c.category = 'producer') AS producer_rating
    FROM career_history c
    JOIN (
        SELECT now.imdb_name_id, now.date_published, avg(v.weighted_average_vote) AS record
        FROM (SELECT DISTINCT imdb_name_id, date_published FROM career_history) now
        JOIN (SELECT DISTINCT imdb_name_id, imdb_title_id, date_published FROM career_history) past
          ON past.imdb_name_id = now.imdb_name_id AND past.date_published < now.date_published
        JOIN ratings v ON v.imdb_title_id = past.imdb_title_id
        GROUP BY now.imdb_name_id, now.date_published
    ) e ON e.imdb_name_id = c.imdb_name_id AND e.date_published = c.date_published
    GROUP BY c.imdb_title_id
) t ON t.imdb_title_id = f.imdb_title_id
