SELECT occupation_code, row.occupation_name, row.occupation_category, row.occupation_level,
       row.scm_function, row.is_active, stored.created_date,
       coalesce(row.changed_at, stored.updated_date) AS updated_date
FROM (SELECT * FROM occupation_definitions UNION ALL BY NAME SELECT * FROM accepted_changes) row
JOIN occupation_definitions stored USING (occupation_code)
WHERE occupation_code NOT IN (SELECT occupation_code FROM accepted_changes WHERE change_type = 'delete')
QUALIFY row_number() OVER (PARTITION BY occupation_code
                           ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
