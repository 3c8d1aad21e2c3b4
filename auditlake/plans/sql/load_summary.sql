SELECT r.feed, r.source_file, r.rows_read, COALESCE(a.n, 0) AS rows_accepted, r.rows_read - COALESCE(a.n, 0) AS rows_rejected,
       a.year, a.quarter
FROM (
    SELECT 'general' AS feed, source_file, count(*) AS rows_read FROM annual_reports WHERE source_file LIKE '%.csv' GROUP BY 2
    UNION ALL SELECT 'financial', source_file, count(*) FROM report_elements WHERE source_file LIKE '%.csv' GROUP BY 2
    UNION ALL SELECT 'tax', source_file, count(*) FROM quarterly_taxes WHERE source_file LIKE '%.csv' GROUP BY 2
) r LEFT JOIN (
    SELECT 'general' AS feed, source_file, count(*) AS n, CAST(NULL AS INTEGER) AS year, CAST(NULL AS INTEGER) AS quarter FROM general_ok GROUP BY 2
    UNION ALL SELECT 'financial', source_file, count(*), min(year), NULL FROM financial_ok GROUP BY 2
    UNION ALL SELECT 'tax', source_file, count(*), min(year), min(quarter) FROM tax_ok GROUP BY 2
) a ON r.feed = a.feed AND r.source_file = a.source_file
