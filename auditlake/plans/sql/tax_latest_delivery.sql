SELECT DISTINCT t.* FROM tax_ok t
JOIN (
    SELECT reg_code, year, quarter, arg_max(source_file, (modified_at, source_file)) AS source_file
    FROM (SELECT t.reg_code, t.year, t.quarter, t.source_file, f.modified_at
          FROM tax_ok t LEFT JOIN feed_files f ON f.path = t.source_file WHERE t.reg_code IS NOT NULL)
    GROUP BY 1, 2, 3) w
ON t.reg_code = w.reg_code AND t.year = w.year AND t.quarter = w.quarter AND t.source_file = w.source_file
