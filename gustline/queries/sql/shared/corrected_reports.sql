SELECT *, year(observed_at)::INT AS year FROM silver_corrections_upsert
