SELECT fy_report_id,
       CASE WHEN current_liabilities <> 0 THEN current_assets / current_liabilities END AS current_ratio,
       CASE WHEN assets <> 0 THEN equity / assets END AS equity_ratio,
       CASE WHEN revenue <> 0 THEN profit_loss / revenue END AS profit_margin
FROM (SELECT DISTINCT * FROM fin_rows)
