WITH verdicts AS (
  SELECT 'occupation_definitions' AS table_name, MAP {
    'bad_code': count(*) - count(*) FILTER (length(occupation_code) <= 10),
    'bad_name': count(*) - count(*) FILTER (length(occupation_name) <= 255),
    'bad_category': count(*) - count(*) FILTER (occupation_category IN ('core', 'extended')),
    'bad_level': count(*) FILTER (occupation_level NOT IN (SELECT unnest(levels) FROM listed_values)),
    'bad_function': count(*) FILTER (scm_function NOT IN (SELECT unnest(functions) FROM listed_values)),
    'repeated_key': count(*) FILTER (same_key > 1)
  } AS broken, count(*) AS checked
  FROM (SELECT *, count(*) OVER (PARTITION BY occupation_code) AS same_key FROM occupation_definitions)
  UNION ALL
  SELECT 'wage_facts', MAP {
    'missing_value': count(*) - count(id),
    'bad_year': count(*) - count(*) FILTER (data_year BETWEEN 1901 AND 2155),
    'ratio_range': count(wage_distribution) - count(wage_ratio),
    'flag_disagrees': count(*) FILTER (
      data_available IS DISTINCT FROM (coalesce(employment, median_wage, mean_wage) IS NOT NULL)),
    'bad_json': count(*) FILTER (NOT json_valid(raw_api_response)),
    'repeated_id': count(*) FILTER (same_id > 1),
    'repeated_key': count(*) FILTER (same_key > 1),
    'unknown_code': count(*) - count(*) FILTER (
      occupation_code IN (SELECT occupation_code FROM occupation_definitions))
  }, count(*)
  FROM (SELECT *, count(*) OVER (PARTITION BY id) AS same_id,
               count(*) OVER (PARTITION BY occupation_code, data_year) AS same_key
        FROM derived_facts)
  UNION ALL
  SELECT 'data_refresh_log', MAP {
    'missing_value': count(*) FILTER (
      list_count([id, occupations_requested, occupations_successful, api_calls_made]) < 4),
    'bad_year': count(*) - count(*) FILTER (data_year BETWEEN 1901 AND 2155),
    'bad_set': count(*) - count(*) FILTER (occupation_set IN ('core', 'extended', 'both')),
    'bad_status': count(*) FILTER (refresh_status NOT IN ('success', 'partial', 'failed')),
    'status_disagrees': count(*) FILTER ((refresh_status = 'success') <> (error_count = 0)),
    'repeated_id': count(*) FILTER (same_id > 1)
  }, count(*)
  FROM (SELECT *, count(*) OVER (PARTITION BY id) AS same_id FROM data_refresh_log)
)
SELECT table_name, rule,
       rule NOT IN ('flag_disagrees', 'ratio_range', 'bad_json', 'status_disagrees') AS required,
       checked, broken[rule] AS violations
FROM (SELECT *, unnest(map_keys(broken)) AS rule FROM verdicts)
