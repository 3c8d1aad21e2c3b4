SELECT s.entity_id, CAST(g.q // 4 AS INTEGER) AS year, CAST(g.q % 4 + 1 AS INTEGER) AS quarter
FROM (SELECT entity_id, min(year * 4 + quarter - 1) AS lo, max(year * 4 + quarter - 1) AS hi FROM tax_rows GROUP BY entity_id) s,
     LATERAL (SELECT range AS q FROM range(s.lo + 1, s.hi)) g
WHERE NOT EXISTS (SELECT 1 FROM tax_rows t WHERE t.entity_id = s.entity_id AND t.year * 4 + t.quarter - 1 = g.q)
