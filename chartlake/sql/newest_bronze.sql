(SELECT * FROM bronze_rows WHERE run_ts = (SELECT max(run_ts) FROM bronze_rows))
