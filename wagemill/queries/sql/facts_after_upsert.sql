-- The id of an inserted fact is free, and is left null here.
SELECT occupation_code, data_year, id, staged.employment, staged.median_wage, staged.mean_wage,
       staged.data_available, raw_response AS raw_api_response,
       if(id IS NULL, TIMESTAMPTZ '2025-05-06 00:00:00+00', created_date) AS created_date,
       TIMESTAMPTZ '2025-05-06 00:00:00+00' AS updated_date,
       if(id IS NULL, 'inserted', 'updated') AS action
FROM current_staged staged LEFT JOIN wage_facts USING (occupation_code, data_year)
UNION ALL BY NAME
SELECT *, 'kept' AS action FROM wage_facts ANTI JOIN current_staged USING (occupation_code, data_year)
