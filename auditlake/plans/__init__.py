"""Jobs and analyses: staging, star schema, audit questions and reports."""
