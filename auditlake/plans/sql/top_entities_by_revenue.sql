SELECT year, entity_id, rank, revenue FROM (
    SELECT year, entity_id, revenue, CAST(rank() OVER (PARTITION BY year ORDER BY revenue DESC) AS INTEGER) AS rank
    FROM yearly_tax WHERE revenue IS NOT NULL AND year BETWEEN 2020 AND 2024)
WHERE rank <= 10
