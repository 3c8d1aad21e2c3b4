SELECT k.reg_code, k.year, k.quarter, m.measure, m.old_value, m.new_value, k.old_file, k.new_file
FROM (
    SELECT reg_code, year, quarter,
           arg_min(source_file, (modified_at, source_file)) AS old_file,
           arg_max(source_file, (modified_at, source_file)) AS new_file
    FROM (SELECT DISTINCT t.reg_code, t.year, t.quarter, t.source_file, f.modified_at
          FROM tax_ok t LEFT JOIN feed_files f ON f.path = t.source_file WHERE t.reg_code IS NOT NULL)
    GROUP BY 1, 2, 3 HAVING count(*) > 1) k
JOIN (SELECT DISTINCT * FROM tax_ok) o ON o.reg_code = k.reg_code AND o.year = k.year AND o.quarter = k.quarter AND o.source_file = k.old_file
JOIN (SELECT DISTINCT * FROM tax_ok) n ON n.reg_code = k.reg_code AND n.year = k.year AND n.quarter = k.quarter AND n.source_file = k.new_file
CROSS JOIN LATERAL (VALUES
    ('state_taxes', o.state_taxes, n.state_taxes), ('employee_taxes', o.employee_taxes, n.employee_taxes),
    ('revenue', o.revenue, n.revenue), ('employees', CAST(o.employees AS BIGINT), CAST(n.employees AS BIGINT))) m(measure, old_value, new_value)
WHERE m.old_value IS DISTINCT FROM m.new_value
  AND (SELECT count(*) FROM (SELECT DISTINCT * FROM tax_ok x WHERE x.reg_code = k.reg_code AND x.year = k.year AND x.quarter = k.quarter AND x.source_file = k.old_file)) = 1
  AND (SELECT count(*) FROM (SELECT DISTINCT * FROM tax_ok x WHERE x.reg_code = k.reg_code AND x.year = k.year AND x.quarter = k.quarter AND x.source_file = k.new_file)) = 1
