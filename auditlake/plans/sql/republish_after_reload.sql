SELECT _id, COALESCE(s.value, f.value, p.value) AS value, COALESCE(f.value, p.value) AS earlier_value, s.value IS NOT NULL AS current
FROM published_counts p
FULL JOIN (
    SELECT COALESCE(CAST(fiscal_year AS VARCHAR), '') || '_audited_' || COALESCE(audited, '') AS _id, CAST(count(*) AS VARCHAR) AS value
    FROM general_ok WHERE source_file NOT LIKE 'again/%' GROUP BY 1) f USING (_id)
FULL JOIN (
    SELECT COALESCE(CAST(fiscal_year AS VARCHAR), '') || '_audited_' || COALESCE(audited, '') AS _id, CAST(count(*) AS VARCHAR) AS value
    FROM general_ok WHERE source_file NOT IN (SELECT source_file FROM main.annual_reports_again) GROUP BY 1) s USING (_id)
