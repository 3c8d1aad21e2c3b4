SELECT year, quarter, count(*) AS rows, count(DISTINCT entity_id) AS entities, CAST(sum(state_taxes) AS BIGINT) AS state_taxes,
       CAST(sum(labour_taxes) AS BIGINT) AS labour_taxes, CAST(sum(revenue) AS BIGINT) AS revenue, CAST(sum(nr_employees) AS BIGINT) AS employees
FROM tax_rows GROUP BY year, quarter
