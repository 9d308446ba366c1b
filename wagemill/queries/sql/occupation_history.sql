SELECT *, pow(last_median / first_median, 1 / nullif(last_year - first_year, 0)) AS yearly_factor
FROM (
  SELECT occupation_code, occupation_name, count(*) AS year_count, min(data_year) AS first_year,
         max(data_year) AS last_year, first(median_wage ORDER BY data_year) AS first_median,
         last(median_wage ORDER BY data_year) AS last_median,
         last(data_year ORDER BY median_wage, data_year) AS peak_year
  FROM described_facts WHERE median_wage > 0 GROUP BY ALL
)
