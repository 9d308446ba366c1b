SELECT occupation_code, data_year, employment, median_wage, mean_wage, data_available
FROM parsed_records
