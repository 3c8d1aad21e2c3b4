-- Both deliveries of every file; the second has "again/" before its name.
annual_reports AS (
    SELECT * FROM main.annual_reports
    UNION ALL SELECT * REPLACE ('again/' || source_file AS source_file) FROM main.annual_reports_again
),
quarterly_taxes AS (
    SELECT * FROM main.quarterly_taxes
    UNION ALL SELECT * REPLACE ('again/' || source_file AS source_file) FROM main.quarterly_taxes_again
),
arrived AS (
    SELECT feed, path, path AS version, modified_at FROM feed_files WHERE path LIKE '%.csv'
    UNION ALL SELECT feed, path, 'again/' || path, modified_at FROM feed_files_again WHERE path LIKE '%.csv'
),
