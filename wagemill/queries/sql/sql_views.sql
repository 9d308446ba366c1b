SELECT occupation_code, occupation_name, own.occupation_level, own.data_year, median_wage,
       avg_median_wage, (median_wage - avg_median_wage)::DECIMAL(15, 6) AS premium
FROM snapshot_rows own
JOIN level_figures peers ON own.occupation_level IS NOT DISTINCT FROM peers.occupation_level
WHERE data_available AND occupation_category = 'core' AND median_wage > avg_median_wage
