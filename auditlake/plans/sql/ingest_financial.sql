SELECT * FROM financial_ok
