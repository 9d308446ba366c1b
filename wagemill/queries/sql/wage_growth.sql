SELECT this.occupation_code, this.data_year, this.median_wage - before.median_wage AS median_change,
       CASE WHEN before.median_wage > 0 THEN median_change / before.median_wage END AS median_growth,
       CASE WHEN before.employment > 0
            THEN (this.employment::BIGINT - before.employment) / before.employment END AS employment_growth
FROM wage_facts this
JOIN wage_facts before
  ON before.occupation_code = this.occupation_code AND before.data_year = this.data_year - 1
WHERE this.data_available AND before.data_available
