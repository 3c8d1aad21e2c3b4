SELECT COALESCE(o._id, n._id) AS _id, o.value AS old_value, n.value AS new_value,
       CASE WHEN o._id IS NULL THEN 'added' WHEN n._id IS NULL THEN 'kept'
            WHEN o.value = n.value THEN 'same' ELSE 'changed' END AS change
FROM published_counts o
FULL OUTER JOIN (
    SELECT _id, CAST(sum(c) AS VARCHAR) AS value
    FROM (SELECT COALESCE(CAST(fiscal_year AS VARCHAR), '') || '_audited_' || COALESCE(audited, '') AS _id, count(*) AS c
          FROM general_ok GROUP BY fiscal_year, audited)
    GROUP BY _id) n ON o._id = n._id
