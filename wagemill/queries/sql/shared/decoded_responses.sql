-- Each response once, with its body as a document if that is one complete JSON object.
SELECT *, coalesce(status = 'REQUEST_SUCCEEDED', false) AS succeeded,
       CASE WHEN len(messages) > 0 THEN array_to_string(messages, '; ') END AS message
FROM (
  SELECT *,
         CASE WHEN json_type(doc, '$.status') = 'VARCHAR' THEN doc ->> '$.status' END AS status,
         [entry ->> '$' FOR entry IN json_extract(doc, '$.message[*]')
          IF json_type(entry) = 'VARCHAR'] AS messages,
         json_extract(doc, '$.Results.series[*]') AS series
  FROM (
    SELECT *, CASE WHEN json_type(TRY_CAST(body AS JSON)) = 'OBJECT' THEN body END::JSON AS doc
    FROM (SELECT DISTINCT * FROM landed_responses)
  )
)
