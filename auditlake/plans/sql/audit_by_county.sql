SELECT a.county, r.fiscal_year, count(DISTINCT r.entity_id) AS entities,
       count(DISTINCT r.entity_id) FILTER (WHERE r.audited) AS audited_entities,
       (count(DISTINCT r.entity_id) FILTER (WHERE r.audited)) / count(DISTINCT r.entity_id) AS share
FROM fy_report_dim r
JOIN (
    SELECT entity_id, year, county FROM (
        SELECT e.entity_id, t.year, t.county,
               row_number() OVER (PARTITION BY e.entity_id, t.year ORDER BY t.quarter DESC, t.county DESC NULLS LAST) AS rn
        FROM tax_ok t JOIN entity_dim e ON t.reg_code = e.reg_code)
    WHERE rn = 1 AND county IS NOT NULL) a ON a.entity_id = r.entity_id AND a.year = r.fiscal_year
GROUP BY a.county, r.fiscal_year
