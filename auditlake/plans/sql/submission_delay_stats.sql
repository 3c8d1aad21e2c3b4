SELECT fiscal_year, count(*) AS reports, CAST(min(d) AS INTEGER) AS min_days, CAST(max(d) AS INTEGER) AS max_days, avg(d) AS avg_days
FROM (SELECT fiscal_year, date_diff('day', period_end, submission_date) AS d FROM fy_report_dim
      WHERE fiscal_year IS NOT NULL AND period_end IS NOT NULL AND submission_date IS NOT NULL)
GROUP BY fiscal_year
