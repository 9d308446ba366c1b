-- Each request with its answer; the answer's columns are null if there is none.
SELECT *
FROM (SELECT occupation_code, start_year, end_year, requested_at, count(*) AS responses
      FROM decoded_responses GROUP BY ALL)
LEFT JOIN (
  SELECT occupation_code, start_year, end_year, requested_at, response_id, attempt, status, message,
         body, CASE WHEN len(series) > 0 THEN body END AS raw_api_response
  FROM decoded_responses
  WHERE succeeded AND attempt <= 3
  QUALIFY row_number() OVER (PARTITION BY occupation_code, start_year, end_year, requested_at
                             ORDER BY attempt, response_id) = 1
) USING (occupation_code, start_year, end_year, requested_at)
