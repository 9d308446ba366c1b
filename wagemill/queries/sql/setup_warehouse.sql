SELECT occupation_code, occupation_name, occupation_category, occupation_level, scm_function,
       true AS is_active, TIMESTAMPTZ '2025-05-06 00:00:00+00' AS created_date, created_date AS updated_date
FROM checked_intake
WHERE flaw IS NULL
QUALIFY line_id = min(line_id) OVER (PARTITION BY occupation_code)
