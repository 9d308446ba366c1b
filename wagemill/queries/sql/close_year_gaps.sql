WITH offered AS (
  SELECT occupation_code, data_year, round(found.employment) AS workers,
         round(found.median_wage, 2) AS median, round(found.mean_wage, 2) AS mean, stored.id
  FROM range_figures found
  JOIN occupation_definitions USING (occupation_code)
  LEFT JOIN wage_facts stored USING (occupation_code, data_year)
  WHERE is_active AND data_available IS NOT TRUE AND data_year BETWEEN 1901 AND 2155
    AND (found.median_wage > 0 AND abs(found.mean_wage) * 20000 >= found.median_wage * 1999999) IS NOT TRUE
)
SELECT occupation_code, data_year, workers::INT AS employment, median::DECIMAL(10, 2) AS median_wage,
       mean::DECIMAL(10, 2) AS mean_wage, if(id IS NULL, 'inserted', 'updated') AS action
FROM offered
WHERE (workers NOT BETWEEN -2147483648 AND 2147483647
       OR greatest(abs(median), abs(mean)) >= 100000000) IS NOT TRUE
