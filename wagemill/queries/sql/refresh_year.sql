WITH loaded AS (
  SELECT * FROM load_records
  WHERE data_year = 2024 AND occupation_category = 'core' AND fits
    AND NOT EXISTS (SELECT 1 FROM wage_facts WHERE data_year = 2024 AND data_available)
), afterwards AS (
  SELECT occupation_code, data_year, loaded.employment, loaded.median_wage, loaded.mean_wage,
         exact_median AS m, exact_mean AS u, loaded.data_available,
         if(id IS NULL, TIMESTAMPTZ '2025-05-06 00:00:00+00', created_date) AS created_date,
         TIMESTAMPTZ '2025-05-06 00:00:00+00' AS updated_date
  FROM loaded LEFT JOIN wage_facts USING (occupation_code, data_year)
  UNION ALL
  SELECT occupation_code, data_year, employment, median_wage, mean_wage,
         (median_wage * 1000000)::HUGEINT, (mean_wage * 1000000)::HUGEINT,
         data_available, created_date, updated_date
  FROM wage_facts ANTI JOIN loaded USING (occupation_code, data_year)
)
SELECT occupation_code, data_year, employment, median_wage, mean_wage,
       (sign(m) * ((abs(m) + 10400000) // 20800000) * 0.01)::DECIMAL(8, 2) AS median_hourly,
       (sign(u) * ((abs(u) + 10400000) // 20800000) * 0.01)::DECIMAL(8, 2) AS mean_hourly,
       CASE WHEN m > 0 THEN TRY_CAST(sign(u) * ((20000 * abs(u) + m) // (2 * m)) * 0.0001
                                     AS DECIMAL(6, 4)) END AS wage_ratio,
       CASE WHEN m > 0 AND 100 * u > 115 * m THEN 'Right-skewed (high earners)'
            WHEN m > 0 AND 100 * u < 85 * m THEN 'Left-skewed (compressed)'
            WHEN m > 0 AND u IS NOT NULL THEN 'Relatively symmetric' END AS wage_distribution,
       data_available, created_date, updated_date
FROM afterwards
