WITH stored AS (
  SELECT data_year, count(*) FILTER (data_available) AS facts, max(updated_date) AS last_fact_update
  FROM wage_facts GROUP BY ALL
), logged AS (
  SELECT data_year, count(*) AS runs, max(refresh_date) AS last_run_at,
         first(refresh_status ORDER BY refresh_date DESC NULLS LAST, id DESC) AS last_run_status,
         max(refresh_date) FILTER (occupations_successful > 0) AS last_useful_run_at
  FROM data_refresh_log GROUP BY ALL
)
SELECT data_year, coalesce(facts, 0) AS available_facts, coalesce(runs, 0) AS runs,
       last_fact_update, last_run_at, last_run_status, last_useful_run_at,
       coalesce(last_run_at < last_fact_update, last_fact_update IS NOT NULL) AS unlogged_writes
FROM stored FULL JOIN logged USING (data_year)
