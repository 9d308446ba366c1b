SELECT (requested_at AT TIME ZONE 'UTC')::DATE AS request_date, count(*) AS requests,
       sum(responses)::BIGINT AS calls, count(*) FILTER (attempt = 1) AS first_try,
       count(*) FILTER (attempt <> 1) AS after_retry, count(*) FILTER (attempt IS NULL) AS unanswered,
       count(*) FILTER (first_answered < requested_at) AS asked_again
FROM (
  SELECT *, min(requested_at) FILTER (attempt IS NOT NULL)
              OVER (PARTITION BY occupation_code, start_year, end_year) AS first_answered
  FROM request_answers
)
GROUP BY ALL
