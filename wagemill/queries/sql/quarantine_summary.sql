WITH remaining AS (
  SELECT occupation_code FROM occupation_definitions
  EXCEPT SELECT occupation_code FROM accepted_changes WHERE change_type = 'delete'
), judged AS (
  SELECT 'staged_wages' AS source, occupation_code, string_split(reasons, ',') AS rules
  FROM checked_staged
  UNION ALL
  SELECT 'catalog_changes', occupation_code, [
    CASE WHEN (occupation_code IN (SELECT occupation_code FROM occupation_definitions)) IS NOT TRUE
         THEN 'unknown_code' END,
    CASE WHEN coalesce(change_type, '') NOT IN ('update', 'delete') THEN 'bad_type' END
  ] || CASE WHEN change_type = 'update' THEN [
    CASE WHEN (length(occupation_name) <= 255) IS NOT TRUE THEN 'bad_name' END,
    CASE WHEN coalesce(occupation_category, '') NOT IN ('core', 'extended') THEN 'bad_category' END,
    CASE WHEN occupation_level NOT IN (SELECT unnest(levels) FROM listed_values) THEN 'bad_level' END,
    CASE WHEN scm_function NOT IN (SELECT unnest(functions) FROM listed_values) THEN 'bad_function' END
  ] ELSE [] END
  FROM (SELECT DISTINCT * FROM catalog_changes)
  UNION ALL
  SELECT 'catalog_intake', occupation_code, [
    CASE WHEN (length(occupation_code) <= 10) IS NOT TRUE THEN 'bad_code' END,
    CASE WHEN (length(occupation_name) <= 255) IS NOT TRUE THEN 'bad_name' END,
    CASE WHEN coalesce(occupation_category, '') NOT IN ('core', 'extended') THEN 'bad_category' END,
    CASE WHEN occupation_level NOT IN (SELECT unnest(levels) FROM listed_values) THEN 'bad_level' END,
    CASE WHEN scm_function NOT IN (SELECT unnest(functions) FROM listed_values) THEN 'bad_function' END,
    CASE WHEN occupation_code IN (SELECT * FROM remaining) THEN 'code_exists'
         WHEN line_id > min(line_id) FILTER (flaw IS NULL) OVER (PARTITION BY occupation_code)
         THEN 'duplicate' END]
  FROM checked_intake
)
SELECT source, rule, count(*) AS records, count(*) FILTER (list_count(rules) = 1) AS only_reason,
       count(DISTINCT occupation_code) AS occupations
FROM (SELECT *, unnest(rules) AS rule FROM judged)
WHERE rule IS NOT NULL
GROUP BY ALL
