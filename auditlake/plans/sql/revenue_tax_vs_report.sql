SELECT m.fy_report_id, m.entity_id, m.fiscal_year, m.report_revenue, y.revenue AS tax_revenue,
       CASE WHEN y.revenue <> 0 THEN m.report_revenue / y.revenue END AS ratio
FROM (SELECT DISTINCT f.fy_report_id, r.entity_id, r.fiscal_year, f.revenue AS report_revenue
      FROM fin_rows f JOIN fy_report_dim r ON r.fy_report_id = f.fy_report_id
      WHERE f.revenue IS NOT NULL AND r.fiscal_year BETWEEN 2020 AND 2023) m
LEFT JOIN yearly_tax y ON y.entity_id = m.entity_id AND y.year = m.fiscal_year
