SELECT f.year, g.fiscal_year, count(*) AS line_items, count(DISTINCT f.report_id) AS reports
FROM financial_ok f
JOIN (SELECT DISTINCT report_id, fiscal_year FROM general_ok WHERE fiscal_year IS NOT NULL) g ON f.report_id = g.report_id
WHERE f.year <> g.fiscal_year
GROUP BY f.year, g.fiscal_year
