SELECT occupation_code, data_year, median_hourly, mean_hourly, wage_ratio, wage_distribution,
       stem || '01' AS bls_employment_series_id, stem || '13' AS bls_median_wage_series_id,
       stem || '04' AS bls_mean_wage_series_id
FROM (SELECT *, 'OEUN0000000000000' || repeat('0', 6 - length(replace(occupation_code, '-', '')))
                || replace(occupation_code, '-', '') AS stem
      FROM derived_facts)
