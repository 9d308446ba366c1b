SELECT *, occupations / sum(occupations) OVER (PARTITION BY data_year, from_distribution) AS share
FROM (
  SELECT this.data_year, before.wage_distribution AS from_distribution,
         this.wage_distribution AS to_distribution, count(*) AS occupations
  FROM derived_facts this
  JOIN derived_facts before
    ON before.occupation_code = this.occupation_code AND before.data_year = this.data_year - 1
  WHERE this.data_available AND before.data_available
    AND this.wage_distribution IS NOT NULL AND before.wage_distribution IS NOT NULL
  GROUP BY ALL
)
