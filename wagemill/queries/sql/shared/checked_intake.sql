-- Each intake line once, with the first rule it breaks.
SELECT DISTINCT *, CASE
  WHEN occupation_code IS NULL OR length(occupation_code) > 10 THEN 'bad_code'
  WHEN occupation_name IS NULL OR length(occupation_name) > 255 THEN 'bad_name'
  WHEN coalesce(occupation_category, '') NOT IN ('core', 'extended') THEN 'bad_category'
  WHEN occupation_level NOT IN (SELECT unnest(levels) FROM listed_values) THEN 'bad_level'
  WHEN scm_function NOT IN (SELECT unnest(functions) FROM listed_values) THEN 'bad_function'
END AS flaw
FROM catalog_intake
