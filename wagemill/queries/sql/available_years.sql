WITH latest AS (
  SELECT occupation_code, CASE WHEN attempt = 1 THEN response_id END AS response_id
  FROM request_answers
  WHERE start_year = 2020 AND end_year = 2024
  QUALIFY requested_at = max(requested_at) OVER (PARTITION BY occupation_code)
)
SELECT occupation_code,
       list(DISTINCT point_year ORDER BY point_year) FILTER (point_year IS NOT NULL) AS years
FROM latest LEFT JOIN response_points USING (response_id)
GROUP BY ALL
