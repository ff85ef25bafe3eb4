WITH bronze AS (
    SELECT bucket_name, object_key AS bronze_key, max(modified_at) AS bronze_at
    FROM bucket_objects WHERE starts_with(object_key, 'bronze_albums_') GROUP BY ALL
),
silver AS (
    SELECT bucket_name, object_key[8:] AS bronze_key, max(modified_at) AS silver_at
    FROM bucket_objects WHERE starts_with(object_key, 'silver_bronze_albums_') GROUP BY ALL
)
SELECT *, CASE WHEN silver_at IS NULL THEN 'unprocessed'
               WHEN bronze_at IS NULL THEN 'orphaned'
               WHEN silver_at < bronze_at THEN 'stale'
               ELSE 'current' END AS state
FROM bronze FULL JOIN silver USING (bucket_name, bronze_key)
