SELECT fiscal_year, audited, count(*) AS count FROM general_ok GROUP BY ALL
