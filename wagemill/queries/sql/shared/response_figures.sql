-- The unrounded figures of each succeeded response that has any, and whether the store can hold them.
SELECT *, NOT coalesce(
         round(employment) NOT BETWEEN -2147483648 AND 2147483647
         OR abs(round(median_wage, 2)) >= 100000000 OR abs(round(mean_wage, 2)) >= 100000000
         OR (median_wage > 0 AND abs(mean_wage) * 20000 >= median_wage * 1999999), false) AS fits
FROM (
  SELECT response_id,
         arg_max(parsed_value, series_position) FILTER (measure = 'employment') AS employment,
         arg_max(parsed_value, series_position) FILTER (measure = 'median_wage') AS median_wage,
         arg_max(parsed_value, series_position) FILTER (measure = 'mean_wage') AS mean_wage
  FROM response_points
  WHERE point_position = 0 AND parsed_value IS NOT NULL AND measure IS NOT NULL
  GROUP BY response_id
)
