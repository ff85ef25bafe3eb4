SELECT run_ts, artista, album, ano, entrada_parada, count(*) AS copies, min(row_id) AS first_row_id,
       artista IS NULL OR album IS NULL OR ano IS NULL AS has_null
FROM silver_rows
GROUP BY run_ts, artista, album, ano, entrada_parada
HAVING copies > 1 OR has_null
