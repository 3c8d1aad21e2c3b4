SELECT emtak, fiscal_year, entities, audited_entities, share,
       CAST(rank() OVER (PARTITION BY fiscal_year ORDER BY share DESC) AS INTEGER) AS rank
FROM (
    SELECT e.emtak, r.fiscal_year, count(DISTINCT r.entity_id) AS entities,
           count(DISTINCT r.entity_id) FILTER (WHERE r.audited) AS audited_entities,
           (count(DISTINCT r.entity_id) FILTER (WHERE r.audited)) / count(DISTINCT r.entity_id) AS share
    FROM fy_report_dim r JOIN entity_dim e ON r.entity_id = e.entity_id
    WHERE r.fiscal_year IS NOT NULL AND e.emtak IS NOT NULL
    GROUP BY e.emtak, r.fiscal_year)
