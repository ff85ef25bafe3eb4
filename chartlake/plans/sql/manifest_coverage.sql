SELECT url, year::INT AS page_year, count(DISTINCT fetch_id) AS fetches,
       max(fetched_at) FILTER (status = 200) AS last_ok_at
FROM (
    SELECT year, 'https://rankings.example/music/' || if(year % 10 = 0, 'da', 'ay') || year || '.htm' AS url
    FROM range(1950, 2024) AS years (year)
)
LEFT JOIN album_pages USING (url)
GROUP BY url, year
