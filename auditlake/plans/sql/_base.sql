-- Shared relations for the reference SQL (DuckDB): accepted feed rows, the
-- calendar keys and the star-schema models, written from the stated rules.
general_ok AS (
    SELECT report_id, filled_report_id, reg_code, legal_form, status,
           TRY_CAST(regexp_extract(trim(fiscal_year, ' '), '^([+-]?[0-9]+)', 1) AS INTEGER) AS fiscal_year,
           consolidated,
           TRY_CAST(period_start AS DATE) AS period_start,
           TRY_CAST(period_end AS DATE) AS period_end,
           TRY_CAST(submission_date AS DATE) AS submission_date,
           audited, report_category, min_category, audit_type, audit_decision,
           modification_main, modification_other, modification_cont, source_file
    FROM annual_reports
    WHERE source_file LIKE '%.csv'
      AND (fiscal_year IS NULL OR trim(fiscal_year, ' ') = ''
           OR (regexp_full_match(trim(fiscal_year, ' '), '[+-]?[0-9]+([.][0-9]+)?')
               AND TRY_CAST(regexp_extract(trim(fiscal_year, ' '), '^([+-]?[0-9]+)', 1) AS INTEGER) IS NOT NULL))
      AND (period_start IS NULL OR (regexp_full_match(period_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(period_start AS DATE) IS NOT NULL))
      AND (period_end IS NULL OR (regexp_full_match(period_end, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(period_end AS DATE) IS NOT NULL))
      AND (submission_date IS NULL OR (regexp_full_match(submission_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(submission_date AS DATE) IS NOT NULL))
),
financial_ok AS (
    SELECT report_id, table_type, element_est, element_eng,
           TRY_CAST(regexp_extract(trim(element_value, ' '), '^([+-]?[0-9]+)', 1) AS BIGINT) AS element_value,
           CAST(regexp_extract(regexp_extract(source_file, '[^/]*$'), '^(4[.])?([0-9]{4})[_.]', 2) AS INTEGER) AS year,
           source_file
    FROM report_elements
    WHERE source_file LIKE '%.csv'
      AND (element_value IS NULL OR trim(element_value, ' ') = ''
           OR (regexp_full_match(trim(element_value, ' '), '[+-]?[0-9]+([.][0-9]+)?')
               AND TRY_CAST(regexp_extract(trim(element_value, ' '), '^([+-]?[0-9]+)', 1) AS BIGINT) IS NOT NULL))
),
tax_named AS (
    SELECT *,
           regexp_extract(regexp_extract(source_file, '[^/]*$'), '^(tasutud_maksud_)?([0-9]{4})_([A-Za-z]+)_kvartal[.]csv$', 2) AS name_year,
           lower(regexp_extract(regexp_extract(source_file, '[^/]*$'), '^(tasutud_maksud_)?([0-9]{4})_([A-Za-z]+)_kvartal[.]csv$', 3)) AS name_q
    FROM quarterly_taxes
    WHERE source_file LIKE '%.csv'
),
tax_ok AS (
    SELECT reg_code, entity_name, entity_type, sales_tax_reg, emtak_field,
           TRY_CAST(regexp_extract(trim(county, ' '), '^([+-]?[0-9]+)', 1) AS INTEGER) AS county,
           TRY_CAST(regexp_extract(trim(state_taxes, ' '), '^([+-]?[0-9]+)', 1) AS BIGINT) AS state_taxes,
           TRY_CAST(regexp_extract(trim(employee_taxes, ' '), '^([+-]?[0-9]+)', 1) AS BIGINT) AS employee_taxes,
           TRY_CAST(regexp_extract(trim(revenue, ' '), '^([+-]?[0-9]+)', 1) AS BIGINT) AS revenue,
           TRY_CAST(regexp_extract(trim(employees, ' '), '^([+-]?[0-9]+)', 1) AS INTEGER) AS employees,
           CAST(name_year AS INTEGER) AS year,
           CASE name_q WHEN 'i' THEN 1 WHEN 'ii' THEN 2 WHEN 'iii' THEN 3 WHEN 'iv' THEN 4 END AS quarter,
           source_file
    FROM tax_named
    WHERE (county IS NULL OR trim(county, ' ') = '' OR (regexp_full_match(trim(county, ' '), '[+-]?[0-9]+([.][0-9]+)?') AND TRY_CAST(regexp_extract(trim(county, ' '), '^([+-]?[0-9]+)', 1) AS INTEGER) IS NOT NULL))
      AND (state_taxes IS NULL OR trim(state_taxes, ' ') = '' OR (regexp_full_match(trim(state_taxes, ' '), '[+-]?[0-9]+([.][0-9]+)?') AND TRY_CAST(regexp_extract(trim(state_taxes, ' '), '^([+-]?[0-9]+)', 1) AS BIGINT) IS NOT NULL))
      AND (employee_taxes IS NULL OR trim(employee_taxes, ' ') = '' OR (regexp_full_match(trim(employee_taxes, ' '), '[+-]?[0-9]+([.][0-9]+)?') AND TRY_CAST(regexp_extract(trim(employee_taxes, ' '), '^([+-]?[0-9]+)', 1) AS BIGINT) IS NOT NULL))
      AND (revenue IS NULL OR trim(revenue, ' ') = '' OR (regexp_full_match(trim(revenue, ' '), '[+-]?[0-9]+([.][0-9]+)?') AND TRY_CAST(regexp_extract(trim(revenue, ' '), '^([+-]?[0-9]+)', 1) AS BIGINT) IS NOT NULL))
      AND (employees IS NULL OR trim(employees, ' ') = '' OR (regexp_full_match(trim(employees, ' '), '[+-]?[0-9]+([.][0-9]+)?') AND TRY_CAST(regexp_extract(trim(employees, ' '), '^([+-]?[0-9]+)', 1) AS INTEGER) IS NOT NULL))
),
calendar AS (
    SELECT range + 1 AS date_id, CAST(DATE '2000-01-01' + CAST(range AS INTEGER) AS DATE) AS full_date
    FROM range(36526)
),
year_keys AS (
    SELECT CAST(year(full_date) AS INTEGER) AS fiscal_year, min(date_id) AS date_id FROM calendar GROUP BY 1
),
quarter_keys AS (
    SELECT CAST(year(full_date) AS INTEGER) AS year, CAST(quarter(full_date) AS INTEGER) AS quarter, min(date_id) AS date_id
    FROM calendar GROUP BY 1, 2
),
latest_report AS (
    SELECT reg_code, legal_form, status FROM (
        SELECT *, row_number() OVER (PARTITION BY reg_code ORDER BY submission_date DESC NULLS LAST,
               fiscal_year DESC NULLS LAST, report_id DESC NULLS LAST, legal_form DESC NULLS LAST, status DESC NULLS LAST) AS rn
        FROM general_ok) WHERE rn = 1
),
latest_tax AS (
    SELECT reg_code, entity_name AS name, entity_type AS type, emtak_field AS emtak FROM (
        SELECT *, row_number() OVER (PARTITION BY reg_code ORDER BY year DESC, quarter DESC,
               entity_name DESC NULLS LAST, entity_type DESC NULLS LAST, emtak_field DESC NULLS LAST) AS rn
        FROM tax_ok) WHERE rn = 1
),
entity_dim AS (
    SELECT CAST(row_number() OVER (ORDER BY reg_code ASC NULLS LAST, legal_form ASC NULLS LAST, status ASC NULLS LAST,
                name ASC NULLS LAST, type ASC NULLS LAST, emtak ASC NULLS LAST) AS BIGINT) AS entity_id,
           reg_code, legal_form, status, name, type, emtak
    FROM (SELECT COALESCE(l.reg_code, t.reg_code) AS reg_code, l.legal_form, l.status, t.name, t.type, t.emtak
          FROM latest_report l FULL OUTER JOIN latest_tax t ON l.reg_code = t.reg_code)
),
fy_report_dim AS (
    SELECT g.report_id AS fy_report_id, e.entity_id, CAST(y.date_id AS BIGINT) AS fiscal_year_id, g.fiscal_year,
           g.period_start, g.period_end, g.submission_date,
           COALESCE(g.audited = 'Jah', false) AS audited, g.audit_type, g.audit_decision
    FROM general_ok g JOIN entity_dim e ON g.reg_code = e.reg_code
    LEFT JOIN year_keys y ON g.fiscal_year = y.fiscal_year
),
tax_rows AS (
    SELECT e.entity_id, CAST(q.date_id AS BIGINT) AS date_id, t.year, t.quarter, t.state_taxes,
           t.employee_taxes AS labour_taxes, t.revenue, t.employees AS nr_employees
    FROM tax_ok t JOIN entity_dim e ON t.reg_code = e.reg_code
    LEFT JOIN quarter_keys q ON t.year = q.year AND t.quarter = q.quarter
),
tax_fact AS (
    SELECT CAST(row_number() OVER (ORDER BY entity_id ASC NULLS LAST, year ASC NULLS LAST, quarter ASC NULLS LAST,
                state_taxes ASC NULLS LAST, labour_taxes ASC NULLS LAST, revenue ASC NULLS LAST, nr_employees ASC NULLS LAST) AS BIGINT) AS tax_data_id,
           *
    FROM tax_rows
),
pivot_wide AS (
    SELECT report_id,
           max(element_value) FILTER (WHERE element_eng = 'CurrentAssets') AS current_assets,
           max(element_value) FILTER (WHERE element_eng = 'CurrentLiabilities') AS current_liabilities,
           max(element_value) FILTER (WHERE element_eng = 'NonCurrentAssets') AS non_current_assets,
           max(element_value) FILTER (WHERE element_eng = 'NonCurrentLiabilities') AS non_current_liabilities,
           max(element_value) FILTER (WHERE element_eng = 'Revenue') AS revenue,
           max(element_value) FILTER (WHERE element_eng = 'TotalAnnualPeriodProfitLoss') AS profit_loss,
           max(element_value) FILTER (WHERE element_eng = 'TotalProfitLoss') AS total_profit_loss,
           max(element_value) FILTER (WHERE element_eng = 'LaborExpense') AS labour_expense,
           max(element_value) FILTER (WHERE element_eng = 'DeprecationAndImpairmentLossReversal') AS deprecation_impairment,
           max(element_value) FILTER (WHERE element_eng = 'CashAndCashEquivalents') AS cash,
           max(element_value) FILTER (WHERE element_eng = 'Equity') AS equity,
           max(element_value) FILTER (WHERE element_eng = 'IssuedCapital') AS issued_capital,
           max(element_value) FILTER (WHERE element_eng = 'Assets') AS assets
    FROM financial_ok GROUP BY report_id
),
fin_rows AS (
    SELECT f.fy_report_id, p.current_assets, p.current_liabilities, p.non_current_assets, p.non_current_liabilities,
           p.revenue, p.profit_loss, p.total_profit_loss, p.labour_expense, p.deprecation_impairment, p.cash,
           p.equity, p.issued_capital, p.assets
    FROM pivot_wide p JOIN fy_report_dim f ON p.report_id = f.fy_report_id
),
fin_fact AS (
    SELECT CAST(row_number() OVER (ORDER BY fy_report_id) AS BIGINT) AS financial_performance_id, * FROM fin_rows
),
yearly_tax AS (
    SELECT entity_id, year, CAST(count(DISTINCT quarter) AS INTEGER) AS quarters,
           CAST(sum(state_taxes) AS BIGINT) AS state_taxes, CAST(sum(labour_taxes) AS BIGINT) AS labour_taxes,
           CAST(sum(revenue) AS BIGINT) AS revenue, max(nr_employees) AS max_employees
    FROM tax_rows GROUP BY entity_id, year
),
entity_years AS (
    SELECT entity_id, fiscal_year, max(CAST(audited AS INTEGER)) AS audited
    FROM fy_report_dim WHERE fiscal_year IS NOT NULL GROUP BY entity_id, fiscal_year
)
