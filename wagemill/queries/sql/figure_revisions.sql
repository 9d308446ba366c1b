WITH figures AS (
  SELECT occupation_code, start_year AS data_year, requested_at,
         unnest(['employment', 'median_wage', 'mean_wage']) AS measure,
         unnest([employment, median_wage, mean_wage]) AS figure
  FROM request_answers JOIN response_figures USING (response_id)
  WHERE start_year = end_year
)
SELECT occupation_code, data_year, measure, requested_at,
       lag(requested_at) OVER timeline AS previous_requested_at,
       lag(figure) OVER timeline AS old_value, figure AS new_value
FROM figures
WHERE figure IS NOT NULL
WINDOW timeline AS (PARTITION BY occupation_code, data_year, measure ORDER BY requested_at)
QUALIFY old_value <> new_value
