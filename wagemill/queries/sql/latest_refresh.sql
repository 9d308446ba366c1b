SELECT refresh_date, data_year, occupation_set, occupations_requested, occupations_successful,
       refresh_status, error_count
FROM data_refresh_log
QUALIFY row_number() OVER (ORDER BY refresh_date DESC NULLS LAST, id DESC) = 1
