SELECT f.element_eng, r.recognised, count(*) AS line_items, count(DISTINCT f.report_id) AS reports
FROM financial_ok f
JOIN (SELECT unnest(['CurrentAssets', 'CurrentLiabilities', 'NonCurrentAssets', 'NonCurrentLiabilities', 'Revenue',
                     'TotalAnnualPeriodProfitLoss', 'TotalProfitLoss', 'LaborExpense', 'DeprecationAndImpairmentLossReversal',
                     'CashAndCashEquivalents', 'Equity', 'IssuedCapital', 'Assets']) AS recognised) r
  ON replace(lower(trim(f.element_eng, ' ')), 'depreciation', 'deprecation') = replace(lower(r.recognised), 'depreciation', 'deprecation')
WHERE f.element_eng <> r.recognised
GROUP BY f.element_eng, r.recognised
