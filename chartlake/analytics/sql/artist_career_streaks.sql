WITH years AS (
    SELECT DISTINCT artista_id, release_year AS year
    FROM $dated_albums
    WHERE artista_id IS NOT NULL AND release_year IS NOT NULL
),
streak_ends AS (FROM years EXCEPT SELECT artista_id, year - 1 FROM years),
ahead AS (
    SELECT artista_id, years.year, min(streak_ends.year) - years.year + 1 AS streak,
           lead(years.year) OVER (PARTITION BY artista_id ORDER BY years.year) - years.year - 1 AS pause
    FROM years JOIN streak_ends USING (artista_id)
    WHERE streak_ends.year >= years.year
    GROUP BY artista_id, years.year
)
SELECT artista_id, min(year) AS first_year, max(year) AS last_year, count(*)::INT AS active_years,
       max(streak) AS longest_streak, first(year ORDER BY streak DESC, year) AS streak_start,
       coalesce(max(pause), 0) AS longest_pause
FROM ahead
GROUP BY artista_id
