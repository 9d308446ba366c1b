WITH gaps AS (
  SELECT *, fetched_at > lag(fetched_at) OVER (PARTITION BY occupation_code ORDER BY fetched_at)
                         + INTERVAL 30 MINUTE AS opens
  FROM (SELECT DISTINCT response_id, occupation_code, fetched_at FROM landed_responses)
), numbered AS (
  SELECT *, count(*) FILTER (opens) OVER (PARTITION BY occupation_code ORDER BY fetched_at) AS burst
  FROM gaps
)
SELECT occupation_code, min(fetched_at) AS first_fetch, max(fetched_at) AS last_fetch,
       count(*) AS responses
FROM numbered
GROUP BY occupation_code, burst
HAVING count(*) >= 4
