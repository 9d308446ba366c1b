SELECT data_year, workers::BIGINT AS workers,
       min(median_wage) FILTER (covered * 100 >= workers * 10) AS p10,
       min(median_wage) FILTER (covered * 100 >= workers * 25) AS p25,
       min(median_wage) FILTER (covered * 100 >= workers * 50) AS p50,
       min(median_wage) FILTER (covered * 100 >= workers * 75) AS p75,
       min(median_wage) FILTER (covered * 100 >= workers * 90) AS p90
FROM (
  SELECT data_year, median_wage, sum(employment) OVER (PARTITION BY data_year) AS workers,
         sum(employment) OVER (PARTITION BY data_year ORDER BY median_wage) AS covered
  FROM wage_facts WHERE data_available AND median_wage IS NOT NULL AND employment > 0
)
GROUP BY data_year, workers
