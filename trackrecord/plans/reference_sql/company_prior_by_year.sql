-- Each company's yearly rate with the plain mean over its earlier years.
SELECT production_company, year, prod_co_success_rate,
       avg(prod_co_success_rate) OVER (PARTITION BY production_company ORDER BY year
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_rate
FROM company_year_rate
