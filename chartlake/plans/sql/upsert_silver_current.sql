SELECT artista, album, ano, entrada_parada, first(posicao ORDER BY run_ts DESC, row_id) AS posicao,
       min(run_ts) AS first_run_ts, max(run_ts) AS last_run_ts, count(DISTINCT run_ts) AS runs_seen,
       max(run_ts) = (SELECT max(run_ts) FROM silver_rows) AS is_current
FROM silver_rows
GROUP BY artista, album, ano, entrada_parada
