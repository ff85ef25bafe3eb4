SELECT row_number() OVER (ORDER BY run_ts, row_id) AS record_no, * FROM silver_rows
