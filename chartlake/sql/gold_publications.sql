WITH gold AS (SELECT ['charts_data', 'dim_album', 'dim_artista', 'dim_parada', 'fact_album_parada'] AS tables),
writes AS (
    SELECT DISTINCT bucket_name, object_key, modified_at, table_name
    FROM bucket_objects
    JOIN (SELECT unnest(tables) AS table_name FROM gold) ON starts_with(object_key, 'gold_' || table_name || '_')
),
gaps AS (
    SELECT *, modified_at - lag(modified_at) OVER (PARTITION BY bucket_name ORDER BY modified_at) AS gap FROM writes
),
publications AS (
    SELECT bucket_name, min(modified_at) AS started_at, max(modified_at) AS ended_at, count(*) AS writes,
           list(table_name) AS present, (SELECT tables FROM gold) AS expected
    FROM (
        SELECT *, count(*) FILTER (gap > INTERVAL 60 SECONDS)
                  OVER (PARTITION BY bucket_name ORDER BY modified_at) AS number
        FROM gaps
    )
    GROUP BY bucket_name, number
)
SELECT bucket_name, started_at, ended_at, writes,
       coalesce(array_to_string(absent, ','), '') AS missing_tables, len(absent) = 0 AS complete
FROM (SELECT *, [name FOR name IN expected IF NOT list_contains(present, name)] AS absent FROM publications)
