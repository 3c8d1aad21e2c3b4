SELECT c.entity_id, c.year, c.revenue, p.revenue AS prev_revenue,
       CASE WHEN c.revenue IS NOT NULL AND p.revenue > 0 THEN (c.revenue - p.revenue) / p.revenue END AS growth
FROM yearly_tax c JOIN yearly_tax p ON p.entity_id = c.entity_id AND p.year = c.year - 1
WHERE c.year BETWEEN 2021 AND 2023
