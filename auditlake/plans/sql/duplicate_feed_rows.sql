SELECT 'general' AS feed, source_file, report_id AS first_value, count(*) AS copies FROM annual_reports
GROUP BY report_id, filled_report_id, reg_code, legal_form, status, fiscal_year, consolidated, period_start, period_end,
         submission_date, audited, report_category, min_category, audit_type, audit_decision, modification_main,
         modification_other, modification_cont, source_file
HAVING count(*) > 1
UNION ALL
SELECT 'financial', source_file, report_id, count(*) FROM report_elements
GROUP BY report_id, table_type, element_est, element_eng, element_value, source_file HAVING count(*) > 1
UNION ALL
SELECT 'tax', source_file, reg_code, count(*) FROM quarterly_taxes
GROUP BY reg_code, entity_name, entity_type, sales_tax_reg, emtak_field, county, state_taxes, employee_taxes, revenue, employees, source_file
HAVING count(*) > 1
