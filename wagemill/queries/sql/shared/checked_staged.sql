-- Each staged record once, with the rules it breaks and, if it breaks none, its rounded figures.
SELECT stage_id, occupation_code, data_year, reasons IS NULL AS accepted, reasons,
       CASE WHEN reasons IS NULL THEN round(employment)::INT END AS employment,
       CASE WHEN reasons IS NULL THEN round(median_wage, 2)::DECIMAL(10, 2) END AS median_wage,
       CASE WHEN reasons IS NULL THEN round(mean_wage, 2)::DECIMAL(10, 2) END AS mean_wage,
       raw_response, staged_at
FROM (
  SELECT DISTINCT staged.*, nullif(concat_ws(',',
    CASE WHEN staged.occupation_code IS NULL OR length(staged.occupation_code) > 10 THEN 'bad_code'
         WHEN known.occupation_name IS NULL THEN 'unknown_code' END,
    CASE WHEN data_year IS NULL OR data_year NOT BETWEEN 1901 AND 2155 THEN 'bad_year' END,
    CASE WHEN round(employment) NOT BETWEEN -2147483648 AND 2147483647 THEN 'employment_range' END,
    CASE WHEN abs(round(median_wage, 2)) >= 100000000 THEN 'median_range' END,
    CASE WHEN abs(round(mean_wage, 2)) >= 100000000 THEN 'mean_range' END,
    CASE WHEN median_wage > 0 AND abs(mean_wage) * 20000 >= median_wage * 1999999
         THEN 'ratio_range' END,
    CASE WHEN NOT json_valid(raw_response) THEN 'bad_json' END), '') AS reasons
  FROM staged_wages staged LEFT JOIN occupation_definitions known USING (occupation_code)
)
