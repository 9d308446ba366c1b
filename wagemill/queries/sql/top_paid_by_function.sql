SELECT data_year, scm_function,
       (rank() OVER (PARTITION BY data_year, scm_function ORDER BY median_wage DESC))::INT AS wage_rank,
       occupation_code, occupation_name, median_wage, employment
FROM described_facts
WHERE median_wage IS NOT NULL
QUALIFY wage_rank <= 5
