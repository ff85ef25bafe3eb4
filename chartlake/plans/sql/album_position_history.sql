WITH runs AS (
    SELECT run_ts, lead(run_ts) OVER (ORDER BY run_ts) AS next_run FROM (SELECT DISTINCT run_ts FROM bronze_rows)
),
positions AS (
    SELECT artista, album, ano, run_ts, next_run, first(posicao ORDER BY row_id) AS posicao
    FROM bronze_rows JOIN runs USING (run_ts)
    GROUP BY ALL
),
breaks AS (
    SELECT *, lag(next_run) OVER w IS DISTINCT FROM run_ts OR lag(posicao) OVER w IS DISTINCT FROM posicao AS is_new
    FROM positions
    WINDOW w AS (PARTITION BY artista, album, ano ORDER BY run_ts)
)
SELECT artista, album, ano, min(run_ts) AS valid_from, last(next_run ORDER BY run_ts) AS valid_to, posicao,
       count(*) AS run_count
FROM (SELECT *, sum(is_new::INT) OVER (PARTITION BY artista, album, ano ORDER BY run_ts) AS stretch FROM breaks)
GROUP BY artista, album, ano, posicao, stretch
