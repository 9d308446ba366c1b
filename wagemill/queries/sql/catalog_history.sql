WITH deletes AS (
  SELECT occupation_code, min(changed_at) AS deleted_at
  FROM accepted_changes WHERE change_type = 'delete' GROUP BY ALL
), timeline AS (
  SELECT * FROM occupation_definitions
  UNION ALL BY NAME
  SELECT * FROM accepted_changes WHERE change_type = 'update'
  QUALIFY change_id = max(change_id) OVER (PARTITION BY occupation_code, changed_at)
), versions AS (
  SELECT *, [occupation_name, occupation_category, occupation_level, scm_function,
             is_active::VARCHAR] AS state
  FROM timeline LEFT JOIN deletes USING (occupation_code)
  WHERE coalesce(changed_at < deleted_at, true)
  QUALIFY state IS DISTINCT FROM
          lag(state) OVER (PARTITION BY occupation_code ORDER BY changed_at NULLS FIRST)
)
SELECT occupation_code, (row_number() OVER life)::INT AS version, occupation_name,
       occupation_category, occupation_level, scm_function, is_active, changed_at AS valid_from,
       coalesce(lead(changed_at) OVER life, deleted_at) AS valid_to
FROM versions
WINDOW life AS (PARTITION BY occupation_code ORDER BY changed_at NULLS FIRST)
