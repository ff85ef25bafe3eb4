(SELECT *, chart_name AS chart FROM served_charts QUALIFY chart_id = min(chart_id) OVER (PARTITION BY chart_name))
