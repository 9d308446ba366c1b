SELECT date_trunc('month', refresh_date AT TIME ZONE 'UTC')::DATE AS run_month, occupation_set,
       count(*) AS runs,
       count(*) FILTER (refresh_status = 'partial') AS partial_runs,
       count(*) FILTER (refresh_status = 'failed') AS failed_runs,
       count(*) FILTER (refresh_status = 'success' AND occupations_requested > 0
                        AND occupations_successful = 0) AS empty_runs,
       sum(coalesce(error_count, 0))::BIGINT AS errors,
       sum(occupations_successful) / nullif(sum(occupations_requested), 0) AS success_rate,
       median(refresh_duration_seconds::DOUBLE) AS median_seconds
FROM data_refresh_log
GROUP BY ALL
