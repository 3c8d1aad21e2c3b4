SELECT 'date_dim' AS table_name, count(*) AS row_count FROM calendar
UNION ALL SELECT 'entity_dim', count(*) FROM entity_dim
UNION ALL SELECT 'fy_report_dim', count(*) FROM fy_report_dim
UNION ALL SELECT 'tax_fact', count(*) FROM tax_fact
UNION ALL SELECT 'financial_performance_fact', count(*) FROM fin_fact
