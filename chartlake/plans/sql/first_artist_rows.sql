SELECT run_ts, artista, min(row_id) AS row_id FROM silver_rows GROUP BY run_ts, artista
