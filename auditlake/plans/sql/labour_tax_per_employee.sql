SELECT emtak, year, labour_taxes, employee_quarters,
       CASE WHEN employee_quarters = 0 OR labour_taxes IS NULL THEN NULL ELSE labour_taxes / employee_quarters END AS per_employee
FROM (SELECT e.emtak, t.year, CAST(sum(t.labour_taxes) AS BIGINT) AS labour_taxes, COALESCE(CAST(sum(t.nr_employees) AS BIGINT), 0) AS employee_quarters
      FROM tax_rows t JOIN entity_dim e ON t.entity_id = e.entity_id GROUP BY e.emtak, t.year)
