-- Per occupation and year, the accepted staged record that was made last.
SELECT *, coalesce(employment, median_wage, mean_wage) IS NOT NULL AS data_available
FROM checked_staged
WHERE accepted
QUALIFY row_number() OVER (PARTITION BY occupation_code, data_year
                           ORDER BY staged_at DESC, stage_id DESC) = 1
