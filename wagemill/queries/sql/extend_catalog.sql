SELECT line_id, occupation_code,
       CASE WHEN flaw IS NOT NULL THEN flaw
            WHEN occupation_code IN (SELECT occupation_code FROM occupation_definitions) THEN 'code_exists'
            WHEN line_id > min(line_id) OVER (PARTITION BY occupation_code, flaw) THEN 'duplicate'
            ELSE 'added' END AS verdict
FROM checked_intake
