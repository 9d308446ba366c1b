SELECT status, regexp_replace(entry, '[0-9]+', '#', 'g') AS pattern, count(*) AS messages,
       count(DISTINCT response_id) AS responses, count(DISTINCT occupation_code) AS occupations,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (SELECT *, unnest(messages) AS entry FROM decoded_responses)
GROUP BY ALL
