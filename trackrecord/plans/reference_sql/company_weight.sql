-- Mean of the company's yearly rate over the company's titles before this one in (year, id) order.
SELECT t.imdb_title_id, t.year, coalesce(t.production_company, '') AS production_company,
       coalesce(avg(r.prod_co_success_rate) OVER (PARTITION BY coalesce(t.production_company, '')
                                                  ORDER BY t.year, t.imdb_title_id
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS production_co_weight
FROM clean_titles t
JOIN company_year_rate r ON r.production_company = coalesce(t.production_company, '') AND r.year = t.year
