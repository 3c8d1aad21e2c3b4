"""auditlake: company-filings analytics on Spark.

Three CSV feeds (annual report metadata, report line items and quarterly tax
payments) are typed and validated into staging tables, turned into a star
schema of date, entity and report dimensions with tax and financial facts, and
queried for audit questions.  Everything is a DataFrame plan, so the same code
runs in local mode and on a cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
