WITH archived AS (
  SELECT *, json_extract(TRY_CAST(raw_api_response AS JSON), '$.Results.series[*]') AS series
  FROM wage_facts WHERE raw_api_response IS NOT NULL
), readings AS (
  SELECT id, place, right(one ->> '$.seriesID', 2) AS suffix, one ->> '$.data[0].value' AS raw_value,
         TRY_CAST(trim(raw_value) AS DECIMAL(20, 6)) AS number
  FROM (SELECT id, unnest(series) AS one, generate_subscripts(series, 1) AS place FROM archived)
  WHERE json_type(one, '$.seriesID') = 'VARCHAR'
), numbers AS (
  SELECT id, suffix, arg_max(number, place) AS number
  FROM readings
  WHERE regexp_full_match(raw_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
    AND number IS NOT NULL
  GROUP BY ALL
), stored AS (
  SELECT id, occupation_code, data_year, unnest(['01', '13', '04']) AS suffix,
         unnest(['employment', 'median_wage', 'mean_wage']) AS measure,
         unnest([employment::DECIMAL(20, 2), median_wage, mean_wage]) AS stored_value
  FROM archived
)
SELECT occupation_code, data_year, measure, stored_value,
       if(measure = 'employment', round(number), round(number, 2))::DECIMAL(20, 2) AS archived_value
FROM stored LEFT JOIN numbers USING (id, suffix)
WHERE stored_value IS DISTINCT FROM archived_value
