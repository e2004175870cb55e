-- Clean titles with the five role weights, the genre weight and the company weight.
SELECT t.*, p.actor_weight, p.director_weight, p.writer_weight, p.composer_weight, p.producer_weight,
       g.genre_weight, c.production_co_weight
FROM clean_titles t
JOIN pivot_role_weights p ON p.imdb_title_id = t.imdb_title_id
JOIN genre_weight g ON g.imdb_title_id = t.imdb_title_id
JOIN company_weight c ON c.imdb_title_id = t.imdb_title_id
