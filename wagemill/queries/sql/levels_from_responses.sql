WITH storable AS (
  SELECT occupation_level, data_year, round(employment) AS employment,
         round(median_wage, 2)::DECIMAL(10, 2) AS median_wage
  FROM parsed_records JOIN occupation_definitions USING (occupation_code)
  WHERE data_available AND fits AND data_year BETWEEN 1901 AND 2155
  QUALIFY data_year = max(data_year) OVER ()
)
SELECT occupation_level, data_year, count(*) AS occupation_count,
       sum(employment)::BIGINT AS total_employment,
       (sign(sum(median_wage)) * 0.000001
        * (((abs(sum(median_wage)) * 2000000)::HUGEINT + count(median_wage))
           // (2 * nullif(count(median_wage), 0))))::DECIMAL(14, 6) AS avg_median_wage,
       min(median_wage) AS min_median_wage, max(median_wage) AS max_median_wage,
       stddev_pop(median_wage) AS stddev_median_wage
FROM storable
GROUP BY ALL
ORDER BY avg_median_wage DESC NULLS LAST, occupation_level NULLS LAST
