-- Per occupation and year, the figures that the answers to multi-year requests give.
WITH winners AS (
  SELECT occupation_code, point_year AS data_year, measure, parsed_value
  FROM request_answers JOIN response_points USING (response_id)
  WHERE start_year < end_year AND point_year BETWEEN start_year AND end_year
    AND measure IS NOT NULL AND parsed_value IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY occupation_code, point_year, measure
    ORDER BY requested_at DESC, response_id DESC, series_position DESC, point_position) = 1
)
SELECT occupation_code, data_year,
       max(parsed_value) FILTER (measure = 'employment') AS employment,
       max(parsed_value) FILTER (measure = 'median_wage') AS median_wage,
       max(parsed_value) FILTER (measure = 'mean_wage') AS mean_wage
FROM winners
GROUP BY ALL
