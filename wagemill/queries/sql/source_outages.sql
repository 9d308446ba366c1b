WITH calls AS (
  SELECT occupation_code, NOT succeeded AS failed, floor(epoch(fetched_at) / 3600)::BIGINT AS hour_number
  FROM decoded_responses
), bad_hours AS (
  SELECT hour_number, hour_number - row_number() OVER (ORDER BY hour_number) AS outage
  FROM calls GROUP BY hour_number HAVING count(*) >= 5 AND avg(failed::INT) >= 0.5
)
SELECT to_timestamp(min(hour_number) * 3600) AS outage_start,
       to_timestamp((max(hour_number) + 1) * 3600) AS outage_end,
       count(*) AS responses, count(*) FILTER (failed) AS failures,
       count(DISTINCT occupation_code) FILTER (failed) AS occupations_hit
FROM calls JOIN bad_hours USING (hour_number)
GROUP BY outage
