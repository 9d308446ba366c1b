WITH pieces AS (
  SELECT *, string_split(error_details, '; Failed to insert data for ') AS parts
  FROM data_refresh_log WHERE error_details <> ''
), single AS (
  SELECT id, data_year, refresh_date,
         if(generate_subscripts(parts, 1) > 1, 'Failed to insert data for ', '') || unnest(parts) AS message
  FROM pieces
)
SELECT data_year,
       regexp_replace(regexp_replace(message, '(?s)^.* : ', ''), '[0-9]+', '#', 'g') AS reason,
       count(*) AS messages, count(DISTINCT id) AS runs, max(refresh_date) AS last_seen
FROM single
GROUP BY ALL
