-- Per occupation and year, the answer to the latest single-year request, and its figures.
SELECT occupation_code, start_year AS data_year, employment, median_wage, mean_wage,
       fits IS NOT NULL AS data_available, coalesce(fits, true) AS fits,
       status, message, body, raw_api_response
FROM request_answers LEFT JOIN response_figures USING (response_id)
WHERE start_year = end_year
QUALIFY row_number() OVER (PARTITION BY occupation_code, start_year ORDER BY requested_at DESC) = 1
