SELECT artista_id, nome_artista,
       count(*) FILTER (release_year BETWEEN 1950 AND 1959) AS d1950,
       count(*) FILTER (release_year BETWEEN 1960 AND 1969) AS d1960,
       count(*) FILTER (release_year BETWEEN 1970 AND 1979) AS d1970,
       count(*) FILTER (release_year BETWEEN 1980 AND 1989) AS d1980,
       count(*) FILTER (release_year BETWEEN 1990 AND 1999) AS d1990,
       count(*) FILTER (release_year BETWEEN 2000 AND 2009) AS d2000,
       count(*) FILTER (release_year BETWEEN 2010 AND 2019) AS d2010,
       count(*) FILTER (release_year BETWEEN 2020 AND 2029) AS d2020,
       count(album_id) - count(*) FILTER (release_year BETWEEN 1950 AND 2029) AS other_years
FROM served_artists LEFT JOIN $dated_albums USING (artista_id)
GROUP BY artista_id, nome_artista
