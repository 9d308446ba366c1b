SELECT occupation_code, data_year, employment, median_wage, mean_wage, data_available,
       if(bool_or(data_available) OVER (), 1, 2)::BIGINT AS log_rows
FROM load_records
WHERE data_year = 2023 AND fits
