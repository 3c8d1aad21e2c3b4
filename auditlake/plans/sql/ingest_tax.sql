SELECT * FROM tax_ok
