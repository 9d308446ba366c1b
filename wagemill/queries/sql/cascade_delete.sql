SELECT *
FROM (SELECT 'wage_facts' AS table_name, occupation_code, data_year, id FROM wage_facts
      UNION ALL
      SELECT 'occupation_definitions', occupation_code, NULL, NULL FROM occupation_definitions)
ANTI JOIN (SELECT * FROM catalog_changes WHERE change_type = 'delete') USING (occupation_code)
