SELECT emtak, fiscal_year, entities, audited_entities, share,
       CAST(rank() OVER (PARTITION BY fiscal_year ORDER BY share DESC) AS INTEGER) AS rank
FROM (
    SELECT a.emtak, r.fiscal_year, count(DISTINCT r.entity_id) AS entities,
           count(DISTINCT r.entity_id) FILTER (WHERE r.audited) AS audited_entities,
           (count(DISTINCT r.entity_id) FILTER (WHERE r.audited)) / count(DISTINCT r.entity_id) AS share
    FROM fy_report_dim r
    JOIN (
        SELECT entity_id, year, upper(trim(emtak_field, ' ')) AS emtak FROM (
            SELECT e.entity_id, t.year, t.emtak_field,
                   row_number() OVER (PARTITION BY e.entity_id, t.year ORDER BY t.quarter DESC, t.emtak_field DESC NULLS LAST) AS rn
            FROM tax_ok t JOIN entity_dim e ON t.reg_code = e.reg_code)
        WHERE rn = 1 AND emtak_field IS NOT NULL) a ON a.entity_id = r.entity_id AND a.year = r.fiscal_year
    GROUP BY a.emtak, r.fiscal_year)
