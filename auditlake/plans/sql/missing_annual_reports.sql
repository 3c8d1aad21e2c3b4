SELECT entity_id, year, CAST(sum(revenue) AS BIGINT) AS tax_revenue FROM tax_rows t
WHERE year BETWEEN 2020 AND 2023
GROUP BY entity_id, year
HAVING max(revenue) > 0
   AND NOT EXISTS (SELECT 1 FROM fy_report_dim r WHERE r.entity_id = t.entity_id AND r.fiscal_year = t.year)
