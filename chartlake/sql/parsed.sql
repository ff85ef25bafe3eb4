-- The rows of `unparsed`, with the chart and peak of each token.
parsed AS (
    SELECT * EXCLUDE (heading, digits), digits::INT AS peak,
           trim(left(heading, length(heading) - length(digits)), $whitespace) AS chart
    FROM (
        SELECT *, trim(split_part(entrada_parada, '(', 1), $whitespace) AS heading,
               nullif(regexp_extract(heading, ' ([0-9]{1,3})\z', 1), '') AS digits
        FROM unparsed
    )
)
