SELECT * FROM fy_report_dim
ORDER BY fy_report_id ASC NULLS LAST, entity_id ASC NULLS LAST, fiscal_year_id ASC NULLS LAST, fiscal_year ASC NULLS LAST,
         period_start ASC NULLS LAST, period_end ASC NULLS LAST, submission_date ASC NULLS LAST, audited ASC NULLS LAST,
         audit_type ASC NULLS LAST, audit_decision ASC NULLS LAST
LIMIT 20
