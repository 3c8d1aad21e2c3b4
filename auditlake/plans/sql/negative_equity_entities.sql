SELECT l.entity_id, l.fiscal_year, l.equity, COALESCE(y.audited = 1, false) AS audited
FROM (SELECT r.entity_id, r.fiscal_year, min(f.equity) AS equity
      FROM fin_rows f JOIN fy_report_dim r ON r.fy_report_id = f.fy_report_id
      WHERE r.fiscal_year IS NOT NULL GROUP BY 1, 2 HAVING min(f.equity) < 0) l
LEFT JOIN entity_years y ON y.entity_id = l.entity_id AND y.fiscal_year = l.fiscal_year
