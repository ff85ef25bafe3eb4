SELECT bucket_name, key_prefix, first(object_key ORDER BY modified_at DESC, object_key) AS object_key,
       max(modified_at) AS modified_at, count(DISTINCT object_key) AS snapshots
FROM bucket_objects
JOIN unnest([
    'bronze_albums_', 'silver_bronze_albums_', 'gold_dim_artista_', 'gold_dim_album_', 'gold_dim_parada_',
    'gold_charts_data_', 'gold_fact_album_parada_'
]) AS prefixes (key_prefix) ON starts_with(object_key, key_prefix)
GROUP BY bucket_name, key_prefix
