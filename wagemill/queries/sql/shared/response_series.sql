-- Every series of every succeeded response.
SELECT *, CASE right(series_id, 2) WHEN '01' THEN 'employment' WHEN '04' THEN 'mean_wage'
                                   WHEN '13' THEN 'median_wage' END AS measure
FROM (
  SELECT response_id, (place - 1)::INT AS series_position,
         CASE WHEN json_type(one, '$.seriesID') = 'VARCHAR' THEN one ->> '$.seriesID' END AS series_id,
         json_extract(one, '$.data[*]') AS points
  FROM (SELECT response_id, unnest(series) AS one, generate_subscripts(series, 1) AS place
        FROM decoded_responses WHERE succeeded)
)
