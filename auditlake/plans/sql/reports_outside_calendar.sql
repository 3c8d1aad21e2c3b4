SELECT fiscal_year, count(*) AS reports FROM fy_report_dim WHERE fiscal_year_id IS NULL GROUP BY fiscal_year
