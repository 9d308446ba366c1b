-- The available snapshot rows summed up per level, the mean rounded in integers.
SELECT occupation_level, data_year, count(*) AS occupation_count,
       sum(employment)::BIGINT AS total_employment,
       (sign(sum(median_wage)) * 0.000001
        * (((abs(sum(median_wage)) * 2000000)::HUGEINT + count(median_wage))
           // (2 * nullif(count(median_wage), 0))))::DECIMAL(14, 6) AS avg_median_wage,
       min(median_wage) AS min_median_wage, max(median_wage) AS max_median_wage,
       stddev_pop(median_wage) AS stddev_median_wage
FROM snapshot_rows
WHERE data_available
GROUP BY ALL
