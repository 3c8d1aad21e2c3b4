SELECT e.entity_id, e.reg_code, e.name, e.emtak,
       (SELECT count(*) FROM fy_report_dim r WHERE r.entity_id = e.entity_id) AS reports,
       (SELECT count(DISTINCT fiscal_year) FROM fy_report_dim r WHERE r.entity_id = e.entity_id AND r.audited) AS audited_years,
       (SELECT max(fiscal_year) FROM fy_report_dim r WHERE r.entity_id = e.entity_id) AS last_fiscal_year,
       (SELECT max(year) FROM yearly_tax y WHERE y.entity_id = e.entity_id) AS last_tax_year,
       (SELECT y.revenue FROM yearly_tax y WHERE y.entity_id = e.entity_id ORDER BY y.year DESC LIMIT 1) AS last_tax_revenue,
       (SELECT count(*) FROM fin_rows f WHERE f.fy_report_id IN (SELECT fy_report_id FROM fy_report_dim r WHERE r.entity_id = e.entity_id)) AS report_items
FROM entity_dim e
