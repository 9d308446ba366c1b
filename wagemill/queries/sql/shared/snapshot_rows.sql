-- Occupations with their fact of the latest year, and those without any fact.
SELECT occupation_code, occupation_name, occupation_category, occupation_level, scm_function,
       data_year, employment, median_wage, mean_wage, median_hourly, wage_ratio, wage_distribution,
       data_available
FROM occupation_definitions LEFT JOIN derived_facts USING (occupation_code)
QUALIFY id IS NULL OR data_year = max(data_year) FILTER (data_available) OVER ()
