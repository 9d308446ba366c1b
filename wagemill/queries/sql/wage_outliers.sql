WITH centred AS (
  SELECT *, median(median_wage::DECIMAL(18, 6)) OVER (PARTITION BY data_year, occupation_level) AS middle
  FROM described_facts WHERE median_wage IS NOT NULL
), measured AS (
  SELECT *, median(abs(median_wage - middle)) OVER (PARTITION BY data_year, occupation_level) AS usual
  FROM centred
)
SELECT occupation_code, data_year, occupation_level, median_wage, middle::DOUBLE AS centre,
       usual::DOUBLE AS spread, (median_wage - middle) / usual AS score
FROM measured
WHERE usual > 0 AND abs(median_wage - middle) > 4 * usual
