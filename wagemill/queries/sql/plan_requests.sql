WITH asked AS (
  SELECT occupation_code, occupation_name, occupation_category,
         unnest([2024, 2023, 2020]) AS start_year, unnest([2024, 2023, 2024]) AS end_year,
         'OEUN0000000000000' || repeat('0', 6 - length(replace(occupation_code, '-', '')))
                || replace(occupation_code, '-', '') AS stem
  FROM occupation_definitions WHERE is_active
)
SELECT occupation_code, start_year, end_year, occupation_name, stem || '01' AS employment_series_id,
       stem || '04' AS mean_wage_series_id, stem || '13' AS median_wage_series_id,
       json_object('seriesid', [stem || '01', stem || '04', stem || '13'],
                   'startyear', start_year::VARCHAR, 'endyear', end_year::VARCHAR)::VARCHAR AS payload
FROM asked
WHERE start_year < 2024 OR occupation_category = 'core'
