SELECT occupation_name, data_year, employment, median_wage, mean_wage, data_available
FROM described_facts
ORDER BY updated_date DESC NULLS LAST, data_year DESC, occupation_code DESC
LIMIT 20
