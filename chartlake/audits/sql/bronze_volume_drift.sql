WITH runs AS (
    SELECT run_ts, lag(run_ts) OVER (ORDER BY run_ts) AS previous_run FROM (SELECT DISTINCT run_ts FROM bronze_rows)
),
counts AS (
    SELECT runs.run_ts, page_year,
           count(*) FILTER (bronze_rows.run_ts = previous_run) AS previous_rows,
           count(*) FILTER (bronze_rows.run_ts = runs.run_ts) AS current_rows
    FROM runs JOIN bronze_rows ON bronze_rows.run_ts IN (runs.run_ts, previous_run)
    WHERE previous_run IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       CASE WHEN current_rows = 0 THEN 'vanished'
            WHEN previous_rows = 0 THEN 'appeared'
            WHEN current_rows < 0.9 * previous_rows THEN 'shrunk'
            WHEN current_rows > 1.1 * previous_rows THEN 'grown'
            ELSE 'steady'
       END AS drift
FROM counts
