WITH incoming(table_name, occupation_code, record, seen) AS (
  SELECT 'staged_wages', occupation_code, stage_id, staged_at FROM staged_wages
  UNION SELECT 'landed_responses', occupation_code, response_id, fetched_at FROM landed_responses
  UNION SELECT 'catalog_changes', occupation_code, change_id, changed_at FROM catalog_changes
)
SELECT table_name, occupation_code, count(*) AS records, min(seen) AS first_seen, max(seen) AS last_seen
FROM incoming ANTI JOIN occupation_definitions USING (occupation_code)
WHERE occupation_code IS NOT NULL
GROUP BY ALL
