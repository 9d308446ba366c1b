WITH states AS (
  SELECT occupation_category, is_active,
         CASE WHEN latest.data_available THEN 'up_to_date'
              WHEN latest.id IS NOT NULL THEN 'unavailable'
              WHEN occupation_code IN (SELECT occupation_code FROM wage_facts) THEN 'stale'
              ELSE 'never_loaded' END AS state
  FROM occupation_definitions
  LEFT JOIN (SELECT * FROM wage_facts
             QUALIFY data_year = max(data_year) FILTER (data_available) OVER ()) latest
  USING (occupation_code)
)
SELECT coalesce(occupation_category, 'ALL') AS occupation_category, count(*) AS occupations,
       count(*) FILTER (is_active) AS active,
       count(*) FILTER (state = 'up_to_date') AS up_to_date,
       count(*) FILTER (state = 'unavailable') AS unavailable,
       count(*) FILTER (state = 'never_loaded') AS never_loaded,
       count(*) FILTER (state = 'stale') AS stale
FROM states
GROUP BY ROLLUP (occupation_category)
