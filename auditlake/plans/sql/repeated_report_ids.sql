SELECT report_id, count(*) AS versions, count(DISTINCT source_file) AS files, count(DISTINCT audited) AS labels
FROM (SELECT DISTINCT * FROM general_ok WHERE report_id IS NOT NULL)
GROUP BY report_id HAVING count(*) > 1
