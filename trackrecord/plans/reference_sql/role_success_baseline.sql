-- Year-to-date plain means of the yearly success statistics per role.
SELECT year, category, avg_success, std_success,
       avg(avg_success) OVER w AS avg_pct_success, avg(std_success) OVER w AS avg_std_success
FROM role_year_success
WINDOW w AS (PARTITION BY category ORDER BY year ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY category, year
