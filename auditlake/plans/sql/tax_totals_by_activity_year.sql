SELECT e.emtak, t.year, count(DISTINCT t.entity_id) AS entities, CAST(sum(t.state_taxes) AS BIGINT) AS state_taxes,
       CAST(sum(t.labour_taxes) AS BIGINT) AS labour_taxes, CAST(sum(t.revenue) AS BIGINT) AS revenue
FROM tax_rows t JOIN entity_dim e ON t.entity_id = e.entity_id GROUP BY e.emtak, t.year
