-- Each acceptable change of a catalogued occupation once.
SELECT DISTINCT *
FROM catalog_changes SEMI JOIN occupation_definitions USING (occupation_code)
WHERE change_type = 'delete'
   OR (change_type = 'update' AND length(occupation_name) <= 255
       AND occupation_category IN ('core', 'extended')
       AND coalesce(occupation_level IN (SELECT unnest(levels) FROM listed_values), true)
       AND coalesce(scm_function IN (SELECT unnest(functions) FROM listed_values), true))
