SELECT CAST(year(submission_date) AS INTEGER) AS year, CAST(month(submission_date) AS INTEGER) AS month, count(*) AS reports,
       count(*) FILTER (WHERE audited = 'Jah') AS audited_reports,
       count(*) FILTER (WHERE fiscal_year IS NOT NULL AND fiscal_year < year(submission_date) - 1) AS late_fiscal
FROM general_ok WHERE submission_date IS NOT NULL GROUP BY 1, 2
