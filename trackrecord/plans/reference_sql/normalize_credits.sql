-- Distinct credits with carriage returns removed and actress folded into actor.
SELECT DISTINCT imdb_title_id, imdb_name_id,
       CASE WHEN replace(category, chr(13), '') = 'actress' THEN 'actor' ELSE replace(category, chr(13), '') END AS category
FROM title_principals
