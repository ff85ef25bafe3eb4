WITH last_stars AS (
    SELECT bucket_name, max(started_at) AS started_at, max(ended_at) AS ended_at
    FROM ($gold_publications) WHERE complete GROUP BY bucket_name
),
objects AS (
    SELECT bucket_name, key_prefix, object_key, max(modified_at) AS modified_at,
           bool_or(starts_with(object_key, 'gold_') AND bucket_objects.modified_at BETWEEN started_at AND ended_at)
               AS in_last_star,
           first(size_bytes ORDER BY bucket_objects.modified_at DESC, size_bytes DESC) AS size_bytes
    FROM bucket_objects
    JOIN unnest([
        'bronze_albums_', 'silver_bronze_albums_', 'gold_dim_artista_', 'gold_dim_album_', 'gold_dim_parada_',
        'gold_charts_data_', 'gold_fact_album_parada_'
    ]) AS prefixes (key_prefix) ON starts_with(object_key, key_prefix)
    LEFT JOIN last_stars USING (bucket_name)
    GROUP BY bucket_name, key_prefix, object_key
),
horizons AS (
    SELECT bucket_name, min(newest) - INTERVAL 7 DAYS AS horizon
    FROM (SELECT bucket_name, max(modified_at) AS newest FROM objects GROUP BY bucket_name, key_prefix)
    GROUP BY bucket_name
)
SELECT bucket_name, object_key, modified_at, size_bytes,
       CASE WHEN modified_at >= horizon THEN 'recent'
            WHEN key_prefix = 'bronze_albums_' AND NOT EXISTS (
                FROM objects AS silver
                WHERE silver.bucket_name = objects.bucket_name
                  AND silver.object_key = 'silver_' || objects.object_key
                  AND silver.modified_at >= objects.modified_at
            ) THEN 'unprocessed'
            WHEN in_last_star THEN 'last_star'
            ELSE 'expired'
       END AS verdict
FROM objects JOIN horizons USING (bucket_name)
