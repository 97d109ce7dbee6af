-- reading raw_reports as development_reports
SELECT * FROM feature_table_build
