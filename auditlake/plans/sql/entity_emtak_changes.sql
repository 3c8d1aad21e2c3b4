SELECT reg_code, year, quarter, old_emtak, new_emtak FROM (
    SELECT reg_code, year, quarter, a AS new_emtak, lag(a) OVER (PARTITION BY reg_code ORDER BY year, quarter) AS old_emtak
    FROM (SELECT reg_code, year, quarter, max(upper(trim(emtak_field, ' '))) AS a FROM tax_ok
          WHERE reg_code IS NOT NULL AND emtak_field IS NOT NULL GROUP BY 1, 2, 3))
WHERE old_emtak IS NOT NULL AND old_emtak <> new_emtak
