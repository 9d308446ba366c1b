SELECT occupation_code, coalesce(occupation_name, 'Unknown') AS occupation_name,
       format('{0}01, {0}04, {0}13',
              'OEUN0000000000000' || repeat('0', 6 - length(replace(occupation_code, '-', '')))
                || replace(occupation_code, '-', '')) AS series_ids,
       status AS api_status, message AS api_message, employment, median_wage, mean_wage,
       CASE WHEN status IS NOT NULL THEN data_available END AS data_available,
       body AS raw_api_response
FROM occupation_definitions
FULL JOIN (SELECT * FROM parsed_records WHERE data_year = 2023) USING (occupation_code)
