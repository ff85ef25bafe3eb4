(SELECT * FROM silver_rows WHERE run_ts = (SELECT max(run_ts) FROM silver_rows))
