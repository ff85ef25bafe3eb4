WITH tokens AS $tokens,
silver AS (
    SELECT *, count(DISTINCT [ano]) OVER (PARTITION BY run_ts, artista, album) AS years
    FROM (SELECT run_ts, artista, album, ano, entrada_parada, count(*) AS uses FROM tokens GROUP BY ALL)
),
totals AS (
    SELECT run_ts, sum(uses) AS token_count, count(*) AS silver_count, count(DISTINCT [artista]) AS artist_count,
           count(DISTINCT [artista, album, ano]) AS album_count, count(DISTINCT entrada_parada) AS entry_count,
           sum(years) AS fact_count
    FROM silver GROUP BY run_ts
)
SELECT run_ts, bronze_count, null_lists, coalesce(COLUMNS(totals.* EXCLUDE run_ts), 0)::BIGINT
FROM (
    SELECT run_ts, count(*) AS bronze_count, count(*) - count(entradas_nas_paradas) AS null_lists
    FROM bronze_rows GROUP BY run_ts
)
LEFT JOIN totals USING (run_ts)
