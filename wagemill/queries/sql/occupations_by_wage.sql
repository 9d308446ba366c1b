SELECT * FROM snapshot_rows WHERE data_available ORDER BY median_wage DESC NULLS LAST, occupation_code
