SELECT report_id, count(*) AS line_items, min(year) AS first_year, max(year) AS last_year
FROM financial_ok f
WHERE report_id IS NULL OR NOT EXISTS (SELECT 1 FROM general_ok g WHERE g.report_id = f.report_id)
GROUP BY report_id
