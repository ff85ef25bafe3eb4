SELECT DISTINCT bucket_name, bronze.object_key AS bronze_key, bronze.modified_at AS bronze_at,
       silver.modified_at AS silver_at, (epoch_us(silver_at) - epoch_us(bronze_at)) // 1000000 AS lag_seconds
FROM bucket_objects AS bronze JOIN bucket_objects AS silver USING (bucket_name)
WHERE starts_with(bronze_key, 'bronze_albums_')
  AND silver.object_key = 'silver_' || bronze_key
  AND silver_at BETWEEN bronze_at AND bronze_at + INTERVAL 3600 SECONDS
