WITH manifest AS (
    SELECT year::INT AS manifest_year,
           'https://rankings.example/music/' || if(year % 10 = 0, 'da', 'ay') || year || '.htm' AS url
    FROM range(1950, 2024) AS years (year)
),
answers AS (
    SELECT * FROM album_pages
    WHERE run_ts = (SELECT max(run_ts) FROM album_pages)
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetch_id DESC) = 1
)
SELECT url, manifest_year,
       CASE WHEN fetch_id IS NULL THEN 'unanswered'
            WHEN error <> 'ssl' THEN 'fatal'
            WHEN status = 200 THEN 'ok'
            ELSE 'skipped' END AS outcome,
       status, CASE WHEN outcome = 'ok' THEN length(html)::INT END AS html_chars
FROM (SELECT url FROM manifest UNION SELECT url FROM album_pages)
LEFT JOIN manifest USING (url)
LEFT JOIN answers USING (url)
