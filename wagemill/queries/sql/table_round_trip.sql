SELECT 'wage_facts' AS table_name, id::VARCHAR AS row_key, data_year, median_wage,
       raw_api_response AS text_value, updated_date AS time_value
FROM wage_facts
UNION ALL
SELECT 'occupation_definitions', occupation_code, NULL, NULL, occupation_name, updated_date
FROM occupation_definitions
UNION ALL
SELECT 'data_refresh_log', id::VARCHAR, data_year, NULL, error_details, refresh_date
FROM data_refresh_log
