-- Five role weights as columns, one row per weighted title.
SELECT imdb_title_id,
       max(CASE WHEN category = 'actor' THEN weight END) AS actor_weight,
       max(CASE WHEN category = 'director' THEN weight END) AS director_weight,
       max(CASE WHEN category = 'writer' THEN weight END) AS writer_weight,
       max(CASE WHEN category = 'composer' THEN weight END) AS composer_weight,
       max(CASE WHEN category = 'producer' THEN weight END) AS producer_weight
FROM role_weight GROUP BY imdb_title_id
