SELECT entity_id, min(fiscal_year) AS first_year, count(DISTINCT fiscal_year) AS audited_years
FROM fy_report_dim WHERE audited AND fiscal_year IS NOT NULL GROUP BY entity_id
