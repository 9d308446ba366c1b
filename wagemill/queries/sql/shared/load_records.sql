-- What loads of 2022 to 2024 would write for each active occupation; the wages also in millionths.
SELECT occupation_code, occupation_category, data_year, coalesce(fits, true) AS fits,
       TRY_CAST(round(employment) AS INT) AS employment,
       TRY_CAST(round(median_wage, 2) AS DECIMAL(10, 2)) AS median_wage,
       TRY_CAST(round(mean_wage, 2) AS DECIMAL(10, 2)) AS mean_wage,
       (parsed.median_wage * 1000000)::HUGEINT AS exact_median,
       (parsed.mean_wage * 1000000)::HUGEINT AS exact_mean,
       coalesce(data_available, false) AS data_available, raw_api_response
FROM (SELECT *, unnest([2022, 2023, 2024]) AS data_year FROM occupation_definitions WHERE is_active)
LEFT JOIN parsed_records parsed USING (occupation_code, data_year)
