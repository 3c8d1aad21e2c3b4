SELECT DISTINCT fy_report_id, entity_id, fiscal_year FROM fy_report_dim r
WHERE audited AND fiscal_year BETWEEN 2020 AND 2023
  AND NOT EXISTS (SELECT 1 FROM financial_ok f WHERE f.report_id = r.fy_report_id)
