-- Mean credit weight per title and role.
SELECT imdb_title_id, category, avg(success_weight) AS weight, count(*) AS n_credits
FROM artist_weights GROUP BY imdb_title_id, category
