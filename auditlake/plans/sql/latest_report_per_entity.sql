SELECT * FROM latest_report
