SELECT * FROM range_figures
