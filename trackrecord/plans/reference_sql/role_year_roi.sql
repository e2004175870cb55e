-- Mean and population deviation of lifetime artist return per title year and artist role.
SELECT t.year, a.category, avg(a.pct_profitable) AS pct_profitable,
       stddev_pop(a.pct_profitable) AS std_profitable, count(*) AS n_pairs
FROM normalize_credits n
JOIN clean_titles t ON t.imdb_title_id = n.imdb_title_id
JOIN artist_profitability a ON a.imdb_name_id = n.imdb_name_id
GROUP BY t.year, a.category
