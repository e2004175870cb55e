-- Mean and population deviation of running success rates per role and year, appearances left out.
SELECT category, year, avg(success_rate) AS avg_success, stddev_pop(success_rate) AS std_success,
       count(*) AS n_credits
FROM career_history WHERE category NOT IN ('self', 'archive_footage')
GROUP BY category, year
