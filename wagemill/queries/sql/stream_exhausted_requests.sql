SELECT occupation_code, start_year, end_year, requested_at, count(*) AS failures,
       count(*) - count(body) AS transport_failures, max(fetched_at) AS last_failed_at
FROM decoded_responses
WHERE attempt <= 3
GROUP BY ALL
HAVING list_has_all(list(attempt), [1, 2, 3]) AND NOT bool_or(succeeded)
