SELECT f.feed, f.files, f.last_arrival, p.last_period
FROM (
    SELECT d.feed, count(*) AS files, max(l.modified_at) AS last_arrival
    FROM (SELECT DISTINCT 'general' AS feed, source_file FROM annual_reports
          UNION ALL SELECT DISTINCT 'financial', source_file FROM report_elements
          UNION ALL SELECT DISTINCT 'tax', source_file FROM quarterly_taxes) d
    LEFT JOIN feed_files l ON l.path = d.source_file
    GROUP BY d.feed) f
JOIN (
    SELECT 'general' AS feed, max(fiscal_year) AS last_period FROM general_ok
    UNION ALL SELECT 'financial', max(year) FROM financial_ok
    UNION ALL SELECT 'tax', max(year * 10 + quarter) FROM tax_ok) p ON f.feed = p.feed
