SELECT response_id, occupation_code, attempt, fetched_at,
       CASE WHEN body IS NULL THEN 'no_body' WHEN doc IS NULL THEN 'unreadable'
            WHEN succeeded THEN 'succeeded' ELSE 'declined' END AS outcome,
       status, message, len(series)::INT AS series_count
FROM decoded_responses
