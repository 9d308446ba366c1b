SELECT * FROM level_figures ORDER BY avg_median_wage DESC NULLS LAST, occupation_level NULLS LAST
