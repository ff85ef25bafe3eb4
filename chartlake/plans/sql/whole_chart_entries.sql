WITH lists AS (
    SELECT row_id, run_ts, artista, album, ano,
           list_filter(
               [trim(piece, $whitespace) FOR piece IN regexp_extract_all(entradas_nas_paradas, '(?:\([^()]*\)|[^,])+')],
               lambda entry: entry <> ''
           ) AS entries
    FROM bronze_rows
),
unparsed AS (
    SELECT * EXCLUDE (entries), unnest(entries) AS entrada_parada, generate_subscripts(entries, 1)::INT AS entry_no
    FROM lists
),
$parsed,
dated AS (
    SELECT *, regexp_extract(
        entrada_parada, '\((Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec),? ([0-9]{4})[;)]', ['name', 'digits']
    ) AS entered
    FROM parsed
)
SELECT row_id, entry_no, run_ts, artista, album, ano, entrada_parada AS entry, chart, peak,
       CASE WHEN peak IS NOT NULL
            THEN nullif(regexp_extract(entrada_parada, '[( ]([0-9]{1,4}) weeks\)\z', 1), '')::INT
       END AS weeks,
       nullif(entered.digits, '')::INT AS chart_year,
       month(strptime(nullif(entered.name, ''), '%b'))::INT AS chart_month
FROM dated
