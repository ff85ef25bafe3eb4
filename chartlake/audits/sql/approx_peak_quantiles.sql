WITH unparsed AS $newest_silver,
$parsed
SELECT chart, count(*) AS entries, min(peak) AS best_peak, max(peak) AS worst_peak,
       quantile_disc(peak, 0.25) AS p25, quantile_disc(peak, 0.5) AS p50, quantile_disc(peak, 0.9) AS p90
FROM parsed
WHERE peak IS NOT NULL
GROUP BY chart
