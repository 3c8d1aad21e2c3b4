SELECT fiscal_year, report_category, count(*) AS reports, count(*) FILTER (WHERE audited = 'Jah') AS audited_reports,
       (count(*) FILTER (WHERE audited = 'Jah')) / count(*) AS share
FROM general_ok GROUP BY fiscal_year, report_category
