SELECT * FROM feature_table_build WHERE year = 2019
