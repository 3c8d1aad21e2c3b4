SELECT county, year, quarter, count(*) AS rows, count(DISTINCT reg_code) AS entities, CAST(sum(revenue) AS BIGINT) AS revenue,
       CAST(sum(state_taxes) AS BIGINT) AS state_taxes
FROM tax_ok GROUP BY county, year, quarter
