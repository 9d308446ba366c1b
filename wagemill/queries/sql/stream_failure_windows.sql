SELECT to_timestamp(quarter_hour * 900) AS window_start,
       to_timestamp(quarter_hour * 900 + 3600) AS window_end,
       count(*) AS responses, count(*) FILTER (NOT succeeded) AS failures,
       count(*) FILTER (landed_at > fetched_at + INTERVAL 1 HOUR) AS late,
       failures / responses AS failure_rate
FROM (SELECT *, floor(epoch(fetched_at) / 900)::BIGINT - unnest([0, 1, 2, 3]) AS quarter_hour
      FROM decoded_responses)
GROUP BY quarter_hour
