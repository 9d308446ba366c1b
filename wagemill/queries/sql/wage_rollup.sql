SELECT data_year,
       if(grouping(f.occupation_category) = 1, 'ALL', f.occupation_category) AS occupation_category,
       if(grouping(f.occupation_level) = 1, 'ALL', f.occupation_level) AS occupation_level,
       if(grouping(f.scm_function) = 1, 'ALL', f.scm_function) AS scm_function,
       count(*) AS occupation_count, sum(employment)::BIGINT AS total_employment,
       sum(median_wage)::DOUBLE / count(median_wage) AS avg_median_wage,
       (sum(mean_wage * employment::HUGEINT) FILTER (employment > 0))::DOUBLE
         / sum(employment) FILTER (employment > 0 AND mean_wage IS NOT NULL) AS weighted_mean_wage
FROM described_facts f
GROUP BY data_year, CUBE (f.occupation_category, f.occupation_level, f.scm_function)
