SELECT 'catalog_intake' AS table_name, occupation_code, NULL::INT AS data_year,
       count(DISTINCT line_id) AS records,
       count(DISTINCT [occupation_name, occupation_category, occupation_level, scm_function]) AS variants
FROM catalog_intake WHERE occupation_code IS NOT NULL
GROUP BY occupation_code HAVING records > 1
UNION ALL
SELECT 'staged_wages', occupation_code, data_year, count(DISTINCT stage_id) AS records,
       count(DISTINCT [employment, median_wage, mean_wage])
FROM staged_wages WHERE occupation_code IS NOT NULL AND data_year IS NOT NULL
GROUP BY occupation_code, data_year HAVING records > 1
