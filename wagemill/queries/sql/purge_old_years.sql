SELECT table_name, data_year, count(*) AS rows_before, count(*) FILTER (data_year >= 2021) AS rows_after,
       'Cleaned data older than 2021' AS result
FROM (SELECT 'wage_facts' AS table_name, data_year FROM wage_facts
      UNION ALL SELECT 'data_refresh_log', data_year FROM data_refresh_log)
GROUP BY ALL
