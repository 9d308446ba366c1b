WITH states AS (
  SELECT * FROM occupation_definitions
  UNION ALL BY NAME
  SELECT * FROM accepted_changes WHERE changed_at <= TIMESTAMPTZ '2025-04-15 00:00:00+00'
), classified AS (
  SELECT occupation_code,
         last(occupation_level ORDER BY changed_at NULLS FIRST, change_id) AS occupation_level
  FROM states GROUP BY occupation_code HAVING count(*) FILTER (change_type = 'delete') = 0
), latest AS (
  SELECT * FROM wage_facts WHERE data_available QUALIFY data_year = max(data_year) OVER ()
)
SELECT occupation_level, data_year, count(*) AS occupation_count,
       sum(employment)::BIGINT AS total_employment,
       (sign(sum(median_wage)) * 0.000001
        * (((abs(sum(median_wage)) * 2000000)::HUGEINT + count(median_wage))
           // (2 * nullif(count(median_wage), 0))))::DECIMAL(14, 6) AS avg_median_wage,
       min(median_wage) AS min_median_wage, max(median_wage) AS max_median_wage,
       stddev_pop(median_wage) AS stddev_median_wage
FROM latest JOIN classified USING (occupation_code)
GROUP BY ALL
ORDER BY avg_median_wage DESC NULLS LAST, occupation_level NULLS LAST
