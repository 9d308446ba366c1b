SELECT *, 100 * product(link) OVER (PARTITION BY occupation_level ORDER BY data_year) AS wage_index
FROM (
  SELECT this.occupation_level, this.data_year, count(*) AS matched,
         sum(before.employment::HUGEINT * this.median_wage)
           / sum(before.employment::HUGEINT * before.median_wage) AS link
  FROM described_facts this
  JOIN described_facts before
    ON before.occupation_code = this.occupation_code AND before.data_year = this.data_year - 1
  WHERE this.median_wage > 0 AND before.median_wage > 0 AND before.employment > 0
  GROUP BY ALL
)
