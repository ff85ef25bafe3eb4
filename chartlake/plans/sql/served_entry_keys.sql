SELECT row_id, entrada_parada, min(parada_id) AS parada_id
FROM silver_rows LEFT JOIN served_entries USING (entrada_parada)
GROUP BY row_id, entrada_parada
