SELECT fiscal_year, audit_type, audit_decision, count(*) AS reports
FROM general_ok WHERE audit_type IS NOT NULL GROUP BY ALL
