WITH cells AS (
    SELECT run_ts, unnest(['posicao', 'artista', 'album', 'ano', 'entradas_nas_paradas']) AS column_name,
           unnest([posicao, artista, album, ano, entradas_nas_paradas]) AS value
    FROM bronze_rows
)
SELECT run_ts, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_count,
       max(length(value))::INT AS max_chars, first(value ORDER BY uses DESC, value) AS top_value, max(uses) AS top_count
FROM (SELECT *, count(value) OVER (PARTITION BY run_ts, column_name, value) AS uses FROM cells)
GROUP BY run_ts, column_name
