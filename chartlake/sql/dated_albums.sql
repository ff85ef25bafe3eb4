(
    SELECT *, CASE WHEN regexp_full_match(ano_lancamento, '[0-9]{4}') THEN ano_lancamento::INT END AS release_year
    FROM served_albums
)
