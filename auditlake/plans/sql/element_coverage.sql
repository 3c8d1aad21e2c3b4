SELECT year, element_eng, count(*) AS line_items, count(DISTINCT report_id) AS reports,
       COALESCE(element_eng IN ('CurrentAssets', 'CurrentLiabilities', 'NonCurrentAssets', 'NonCurrentLiabilities', 'Revenue',
                       'TotalAnnualPeriodProfitLoss', 'TotalProfitLoss', 'LaborExpense', 'DeprecationAndImpairmentLossReversal',
                       'CashAndCashEquivalents', 'Equity', 'IssuedCapital', 'Assets'), false) AS mapped
FROM financial_ok GROUP BY year, element_eng
