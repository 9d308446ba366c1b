WITH asked AS (
  SELECT response_id, occupation_code, start_year, end_year,
         ['OEUN0000000000000' || repeat('0', 6 - length(replace(occupation_code, '-', '')))
                || replace(occupation_code, '-', '') || suffix
          FOR suffix IN ['01', '04', '13']] AS expected
  FROM decoded_responses WHERE succeeded
), by_series AS (
  SELECT response_id, count(DISTINCT series_id) FILTER (series_id IN expected) AS found,
         count(*) FILTER (series_id IN expected) AS matching, count(series_position) AS listed
  FROM asked LEFT JOIN response_series USING (response_id) GROUP BY ALL
), by_points AS (
  SELECT response_id, count(point_position)
                      - count(*) FILTER (point_year BETWEEN start_year AND end_year) AS stray
  FROM asked LEFT JOIN response_points USING (response_id) GROUP BY ALL
)
SELECT response_id, occupation_code, (3 - found)::INT AS missing_series,
       (matching - found)::INT AS repeated_series, (listed - matching)::INT AS foreign_series,
       stray::INT AS stray_points
FROM asked JOIN by_series USING (response_id) JOIN by_points USING (response_id)
WHERE found < 3 OR listed > 3 OR stray > 0
