-- The new row's duration and the wording of its errors are free, and are left null here.
SELECT * EXCLUDE (bls_api_key_used) FROM data_refresh_log
UNION ALL BY NAME
SELECT (SELECT coalesce(max(id), 0) + 1 FROM data_refresh_log) AS id,
       TIMESTAMPTZ '2025-05-06 00:00:00+00' AS refresh_date, 2023 AS data_year, 'both' AS occupation_set,
       count(*)::INT AS occupations_requested, count(*)::INT AS api_calls_made,
       (count(*) FILTER (fits AND data_available))::INT AS occupations_successful,
       (count(*) FILTER (NOT fits))::INT AS error_count,
       CASE WHEN error_count = 0 THEN 'success' WHEN occupations_successful > 0 THEN 'partial'
            ELSE 'failed' END AS refresh_status
FROM load_records
WHERE load_records.data_year = 2023
