WITH albums AS (
    SELECT *, dense_rank() OVER (ORDER BY run_ts DESC) AS age
    FROM bronze_rows
    QUALIFY row_number() OVER (PARTITION BY run_ts, artista, album, ano ORDER BY row_id) = 1
)
SELECT coalesce(n.artista, o.artista) AS artista, coalesce(n.album, o.album) AS album, coalesce(n.ano, o.ano) AS ano,
       CASE WHEN o.row_id IS NULL THEN 'added' WHEN n.row_id IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
       o.posicao AS old_posicao, n.posicao AS new_posicao,
       o.entradas_nas_paradas AS old_entries, n.entradas_nas_paradas AS new_entries
FROM (FROM albums WHERE age = 1) AS n
FULL JOIN (FROM albums WHERE age = 2) AS o
    ON [n.artista, n.album, n.ano] IS NOT DISTINCT FROM [o.artista, o.album, o.ano]
WHERE change_type <> 'changed' OR old_posicao IS DISTINCT FROM new_posicao OR old_entries IS DISTINCT FROM new_entries
