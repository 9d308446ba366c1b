WITH missing AS (
  SELECT occupation_code, data_year, id,
         data_year - row_number() OVER (PARTITION BY occupation_code ORDER BY data_year) AS run
  FROM (SELECT occupation_code, unnest(range(2020, 2025))::INT AS data_year
        FROM occupation_definitions WHERE is_active)
  LEFT JOIN wage_facts USING (occupation_code, data_year)
  WHERE data_available IS NOT TRUE
)
SELECT occupation_code, min(data_year) AS start_year, max(data_year) AS end_year,
       count(id)::INT AS tried_years
FROM missing
GROUP BY occupation_code, run
