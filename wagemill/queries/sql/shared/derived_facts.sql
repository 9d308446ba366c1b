-- The stored facts with their derived fields. Quotients are rounded in integers, to be exact.
SELECT * EXCLUDE (m, u),
       (sign(m) * ((2 * abs(m) + 2080) // 4160) * 0.01)::DECIMAL(8, 2) AS median_hourly,
       (sign(u) * ((2 * abs(u) + 2080) // 4160) * 0.01)::DECIMAL(8, 2) AS mean_hourly,
       CASE WHEN m > 0 THEN TRY_CAST(sign(u) * ((20000 * abs(u) + m) // (2 * m)) * 0.0001
                                     AS DECIMAL(6, 4)) END AS wage_ratio,
       CASE WHEN m > 0 AND 100 * u > 115 * m THEN 'Right-skewed (high earners)'
            WHEN m > 0 AND 100 * u < 85 * m THEN 'Left-skewed (compressed)'
            WHEN m > 0 AND u IS NOT NULL THEN 'Relatively symmetric' END AS wage_distribution
FROM (SELECT *, (median_wage * 100)::BIGINT AS m, (mean_wage * 100)::BIGINT AS u FROM wage_facts)
