WITH staffed AS (
  SELECT occupation_code, data_year, employment::HUGEINT AS workers, (mean_wage * 100)::HUGEINT AS cents,
         sum(workers * (2 * cents + 1)) OVER same_year // sum(2 * workers) OVER same_year AS overall
  FROM wage_facts WHERE data_available AND employment > 0 AND mean_wage > 0
  WINDOW same_year AS (PARTITION BY data_year)
), averages AS (
  SELECT this.data_year, count(*) AS matched,
         sum(before.workers * (2 * before.cents + 1)) // sum(2 * before.workers) AS start,
         sum(before.workers * (2 * this.cents + 1)) // sum(2 * before.workers) AS raised,
         sum(this.workers * (2 * this.cents + 1)) // sum(2 * this.workers) AS shifted
  FROM staffed this
  JOIN staffed before
    ON before.occupation_code = this.occupation_code AND before.data_year = this.data_year - 1
  GROUP BY this.data_year
), years AS (
  SELECT DISTINCT data_year, overall FROM staffed
)
SELECT this.data_year, coalesce(matched, 0) AS matched, this.overall * 0.01 AS mean_wage,
       (this.overall - before.overall) * 0.01 AS wage_change,
       coalesce(raised - start, 0) * 0.01 AS raises, coalesce(shifted - raised, 0) * 0.01 AS shifts,
       wage_change - raises - shifts AS turnover
FROM years this
JOIN years before ON before.data_year = this.data_year - 1
LEFT JOIN averages ON averages.data_year = this.data_year
