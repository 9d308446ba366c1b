WITH typed AS (
  SELECT run_id,
         TRY_CAST(regexp_extract(coalesce(year_arg, '2024'), '^ *([0-9]{4}) *$', 1) AS INT) AS number,
         CASE WHEN number BETWEEN 1901 AND 2155 THEN number END AS data_year,
         CASE WHEN set_arg IS NULL THEN 'core'
              WHEN lower(set_arg) IN ('core', 'extended', 'both') THEN lower(set_arg)
         END AS occupation_set,
         CASE WHEN force_arg IN ('TRUE', 'true', 'True', 'T') THEN true
              WHEN force_arg IN ('FALSE', 'false', 'False', 'F') OR force_arg IS NULL THEN false
         END AS force_refresh
  FROM load_queue
), counted AS (
  SELECT * EXCLUDE (number), CASE WHEN data_year IS NOT NULL THEN (
    SELECT count(*) FROM wage_facts f WHERE f.data_year = typed.data_year AND data_available
  ) END AS record_count
  FROM typed
)
SELECT *, CASE WHEN data_year IS NULL OR occupation_set IS NULL OR force_refresh IS NULL THEN 'invalid'
               WHEN force_refresh OR record_count = 0 THEN 'run' ELSE 'skip' END AS verdict
FROM counted
