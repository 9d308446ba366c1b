WITH winners AS (
  SELECT occupation_code, start_year AS data_year, employment, median_wage, mean_wage, fetched_at
  FROM decoded_responses
  JOIN response_figures USING (response_id)
  JOIN occupation_definitions USING (occupation_code)
  WHERE start_year = end_year AND start_year BETWEEN 1901 AND 2155 AND attempt <= 3
    AND is_active AND fits
  QUALIFY row_number() OVER (PARTITION BY occupation_code, start_year
                             ORDER BY requested_at DESC, attempt, response_id) = 1
)
SELECT occupation_code, data_year, round(employment)::INT AS employment,
       round(median_wage, 2)::DECIMAL(10, 2) AS median_wage,
       round(mean_wage, 2)::DECIMAL(10, 2) AS mean_wage,
       true AS data_available, fetched_at AS updated_date
FROM winners
UNION ALL
SELECT occupation_code, data_year, employment, median_wage, mean_wage, data_available, updated_date
FROM wage_facts ANTI JOIN winners USING (occupation_code, data_year)
