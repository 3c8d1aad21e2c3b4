SELECT e.emtak, o.fiscal_year, count(*) AS reports, CAST(sum(f.revenue) AS BIGINT) AS revenue, CAST(sum(f.assets) AS BIGINT) AS assets,
       CAST(sum(f.equity) AS BIGINT) AS equity, count(*) FILTER (WHERE f.equity < 0) AS negative_equity
FROM fin_rows f
JOIN (SELECT fy_report_id, min(entity_id) AS entity_id, min(fiscal_year) AS fiscal_year FROM fy_report_dim GROUP BY 1) o
  ON o.fy_report_id = f.fy_report_id
LEFT JOIN entity_dim e ON e.entity_id = o.entity_id
GROUP BY e.emtak, o.fiscal_year
