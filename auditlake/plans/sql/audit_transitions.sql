SELECT y.fiscal_year,
       count(c.entity_id) FILTER (WHERE NOT c.was AND c.now) AS became,
       count(c.entity_id) FILTER (WHERE c.was AND NOT c.now) AS stopped,
       count(c.entity_id) FILTER (WHERE c.was AND c.now) AS stayed
FROM (SELECT DISTINCT fiscal_year FROM entity_years a
      WHERE EXISTS (SELECT 1 FROM entity_years b WHERE b.fiscal_year = a.fiscal_year - 1)) y
LEFT JOIN (
    SELECT cur.fiscal_year, cur.entity_id, prev.audited = 1 AS was, cur.audited = 1 AS now
    FROM entity_years cur JOIN entity_years prev ON prev.entity_id = cur.entity_id AND prev.fiscal_year = cur.fiscal_year - 1
) c ON c.fiscal_year = y.fiscal_year
GROUP BY y.fiscal_year
