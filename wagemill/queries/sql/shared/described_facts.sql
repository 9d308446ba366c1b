-- The available facts with their occupations' names and classes.
SELECT facts.*, occupation_name, occupation_category, occupation_level, scm_function
FROM wage_facts facts JOIN occupation_definitions USING (occupation_code)
WHERE data_available
