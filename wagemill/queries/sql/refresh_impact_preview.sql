WITH compared AS (
  SELECT occupation_code, data_year, stored.id, fits AND data_year BETWEEN 1901 AND 2155 AS storable,
         [stored.employment::DECIMAL(20, 2), stored.median_wage, stored.mean_wage] AS before,
         [round(parsed.employment), round(parsed.median_wage, 2), round(parsed.mean_wage, 2)] AS after
  FROM parsed_records parsed
  JOIN occupation_definitions USING (occupation_code)
  LEFT JOIN wage_facts stored USING (occupation_code, data_year)
  WHERE is_active
)
SELECT occupation_code, data_year,
       CASE WHEN NOT storable THEN 'refused'
            WHEN id IS NULL THEN 'insert'
            WHEN true IN [before[i] IS NOT NULL AND after[i] IS NULL FOR i IN [1, 2, 3]] THEN 'loses_data'
            WHEN before IS DISTINCT FROM after THEN 'revised'
            ELSE 'unchanged' END AS effect,
       before[2]::DECIMAL(10, 2) AS old_median_wage,
       CASE WHEN storable THEN after[2]::DECIMAL(10, 2) END AS new_median_wage
FROM compared
