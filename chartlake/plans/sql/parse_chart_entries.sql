WITH unparsed AS (SELECT entrada_parada, count(*) AS uses FROM silver_rows GROUP BY ALL),
$parsed
SELECT entrada_parada, uses, chart, peak,
       CASE WHEN peak IS NOT NULL
            THEN nullif(regexp_extract(trim(entrada_parada, $whitespace), '[( ]([0-9]{1,4}) weeks\)\z', 1), '')::INT
       END AS weeks,
       chart_id
FROM parsed LEFT JOIN $catalog USING (chart)
