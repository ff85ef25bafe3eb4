SELECT time_bucket(INTERVAL 10 MINUTES, fetched_at) AS window_start, count(*) AS fetches,
       count(*) FILTER (status = 200 AND NOT is_fatal) AS ok,
       count(*) FILTER (status IS DISTINCT FROM 200 AND NOT is_fatal) AS skipped,
       count(*) FILTER (is_fatal) AS fatal, (skipped + fatal) / fetches AS failure_rate
FROM (SELECT DISTINCT fetch_id, fetched_at, status, coalesce(error <> 'ssl', false) AS is_fatal FROM album_pages)
GROUP BY window_start
