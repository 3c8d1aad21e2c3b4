SELECT entity_id, fiscal_year, count(DISTINCT fy_report_id) AS reports
FROM fy_report_dim WHERE fiscal_year IS NOT NULL AND fy_report_id IS NOT NULL
GROUP BY entity_id, fiscal_year HAVING count(DISTINCT fy_report_id) >= 2
