SELECT run_ts, artista, album, ano, min(row_id) AS row_id FROM silver_rows GROUP BY run_ts, artista, album, ano
