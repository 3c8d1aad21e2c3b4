SELECT y.fiscal_year, COALESCE(c.entities, 0) AS entities, COALESCE(c.audited_entities, 0) AS audited_entities,
       CASE WHEN COALESCE(c.entities, 0) = 0 THEN NULL ELSE COALESCE(c.audited_entities, 0) / c.entities END AS share,
       COALESCE(c.audited_entities, 0) - lag(COALESCE(c.audited_entities, 0)) OVER (ORDER BY y.fiscal_year) AS change
FROM (SELECT CAST(range AS INTEGER) AS fiscal_year FROM range(2016, 2024)) y
LEFT JOIN (
    SELECT fiscal_year, count(DISTINCT entity_id) AS entities, count(DISTINCT entity_id) FILTER (WHERE audited) AS audited_entities
    FROM fy_report_dim GROUP BY fiscal_year) c ON c.fiscal_year = y.fiscal_year
