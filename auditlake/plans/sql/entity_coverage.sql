SELECT s.source, count(c.code) AS entities
FROM (VALUES ('both'), ('general_only'), ('tax_only')) s(source)
LEFT JOIN (
    SELECT COALESCE(g.reg_code, t.reg_code) AS code,
           CASE WHEN g.reg_code IS NOT NULL AND t.reg_code IS NOT NULL THEN 'both'
                WHEN g.reg_code IS NOT NULL THEN 'general_only' ELSE 'tax_only' END AS source
    FROM (SELECT DISTINCT reg_code FROM general_ok WHERE reg_code IS NOT NULL) g
    FULL OUTER JOIN (SELECT DISTINCT reg_code FROM tax_ok WHERE reg_code IS NOT NULL) t ON g.reg_code = t.reg_code
) c ON c.source = s.source
GROUP BY s.source
