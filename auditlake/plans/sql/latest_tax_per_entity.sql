SELECT * FROM latest_tax
