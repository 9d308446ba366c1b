-- Every point of those series, with its year and value where they are well formed.
SELECT * EXCLUDE (raw_year),
       CASE WHEN regexp_full_match(raw_year, '[0-9]{4}') THEN raw_year::INT END AS point_year,
       CASE WHEN regexp_full_match(raw_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
            THEN TRY_CAST(trim(raw_value) AS DECIMAL(20, 6)) END AS parsed_value
FROM (
  SELECT response_id, series_position, (place - 1)::INT AS point_position, series_id, measure,
         point ->> '$.year' AS raw_year,
         CASE WHEN json_type(point, '$.value') NOT IN ('BOOLEAN', 'OBJECT', 'ARRAY')
              THEN point ->> '$.value' END AS raw_value
  FROM (SELECT *, unnest(points) AS point, generate_subscripts(points, 1) AS place
        FROM response_series)
)
