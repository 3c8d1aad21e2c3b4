SELECT s.entity_id, s.year, s.quarters, s.state_taxes, s.labour_taxes, s.revenue, s.max_employees,
       CASE WHEN y.entity_id IS NULL THEN NULL ELSE y.audited = 1 END AS label
FROM (SELECT entity_id, year, CAST(count(DISTINCT quarter) AS INTEGER) AS quarters, CAST(sum(state_taxes) AS BIGINT) AS state_taxes,
             CAST(sum(labour_taxes) AS BIGINT) AS labour_taxes, CAST(sum(revenue) AS BIGINT) AS revenue, max(nr_employees) AS max_employees
      FROM tax_rows WHERE quarter <= 3 GROUP BY entity_id, year) s
LEFT JOIN entity_years y ON y.entity_id = s.entity_id AND y.fiscal_year = s.year
