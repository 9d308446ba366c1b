SELECT *, (record_count > 0)::INT AS exists_flag,
       data_year IS NOT DISTINCT FROM max(data_year) FILTER (record_count > 0) OVER () AS is_latest
FROM (
  SELECT data_year::INT AS data_year, count(*) FILTER (data_available) AS record_count
  FROM range(2010, 2027) asked(data_year) FULL JOIN wage_facts USING (data_year)
  GROUP BY ALL
)
