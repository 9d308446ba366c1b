WITH known AS (
  SELECT occupation_code, data_year AS known_year, (median_wage * 100)::BIGINT AS cents
  FROM wage_facts WHERE data_available AND median_wage > 0
), wanted AS (
  SELECT occupation_code, unnest(range(min(known_year), max(known_year) + 1))::INT AS data_year
  FROM known GROUP BY occupation_code
), spans AS (
  SELECT w.occupation_code, data_year, a.cents AS low, b.cents AS high,
         data_year - a.known_year AS gone, b.known_year - a.known_year AS span
  FROM wanted w
  ASOF JOIN known a ON a.occupation_code = w.occupation_code AND data_year >= a.known_year
  ASOF JOIN known b ON b.occupation_code = w.occupation_code AND data_year <= b.known_year
)
SELECT occupation_code, data_year,
       (if(span = 0, low, (2 * (low * span + (high - low) * gone) + span) // (2 * span))
        * 0.01)::DECIMAL(10, 2) AS median_wage,
       span > 0 AS is_filled
FROM spans
