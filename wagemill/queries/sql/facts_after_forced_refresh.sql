-- The id of an inserted fact is free, and is left null here.
WITH loaded AS (SELECT * FROM load_records WHERE data_year = 2023 AND fits)
SELECT occupation_code, id, data_year, loaded.employment, loaded.median_wage, loaded.mean_wage,
       loaded.data_available, loaded.raw_api_response,
       if(id IS NULL, TIMESTAMPTZ '2025-05-06 00:00:00+00', created_date) AS created_date,
       TIMESTAMPTZ '2025-05-06 00:00:00+00' AS updated_date,
       if(id IS NULL, 'inserted', 'updated') AS action
FROM loaded LEFT JOIN wage_facts USING (occupation_code, data_year)
UNION ALL BY NAME
SELECT *, 'kept' AS action
FROM wage_facts ANTI JOIN loaded USING (occupation_code, data_year)
WHERE data_year = 2023
