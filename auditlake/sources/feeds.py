"""Declared shapes of the three input feeds.

Columns bind by position: the CSV header is ignored and the i-th field gets the
i-th declared name.  Every field is read as text and typed afterwards (see
``auditlake.operators.validate``) so that a bad field rejects its whole row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import StringType, StructField, StructType

SOURCE_FILE = "source_file"


@dataclass(frozen=True)
class FeedSpec:
    """One feed: its name, staging table, typed fields and period rule.

    ``period`` is ``"none"`` (general), ``"year"`` (financial: year from the file
    name) or ``"year_quarter"`` (tax: year and quarter from the file name).
    ``csv_options`` is the CSV dialect; the real one is not published, so it is
    a parameter with the common ``;`` default of the registry exports.
    """

    name: str
    table: str
    fields: tuple[tuple[str, str], ...]
    period: str
    csv_options: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [name for name, _ in self.fields]

    @property
    def first_column(self) -> str:
        return self.fields[0][0]

    def raw_schema(self) -> StructType:
        """All-text schema of the feed's fields, in file order."""
        return StructType([StructField(n, StringType(), True) for n in self.columns])

    def staged_columns(self) -> list[str]:
        extra = {"none": [], "year": ["year"], "year_quarter": ["year", "quarter"]}[self.period]
        return self.columns + extra + [SOURCE_FILE]


DEFAULT_CSV = {"sep": ";", "header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8"}

GENERAL = FeedSpec(
    name="general",
    table="report_general_data",
    fields=(
        ("report_id", "string"),
        ("filled_report_id", "string"),
        ("reg_code", "string"),
        ("legal_form", "string"),
        ("status", "string"),
        ("fiscal_year", "int"),
        ("consolidated", "string"),
        ("period_start", "date"),
        ("period_end", "date"),
        ("submission_date", "date"),
        ("audited", "string"),
        ("report_category", "string"),
        ("min_category", "string"),
        ("audit_type", "string"),
        ("audit_decision", "string"),
        ("modification_main", "string"),
        ("modification_other", "string"),
        ("modification_cont", "string"),
    ),
    period="none",
    csv_options=DEFAULT_CSV,
)

FINANCIAL = FeedSpec(
    name="financial",
    table="report_financial_data",
    fields=(
        ("report_id", "string"),
        ("table_type", "string"),
        ("element_est", "string"),
        ("element_eng", "string"),
        ("element_value", "bigint"),
    ),
    period="year",
    csv_options=DEFAULT_CSV,
)

TAX = FeedSpec(
    name="tax",
    table="tax_data",
    fields=(
        ("reg_code", "string"),
        ("entity_name", "string"),
        ("entity_type", "string"),
        ("sales_tax_reg", "string"),
        ("emtak_field", "string"),
        ("county", "int"),
        ("state_taxes", "bigint"),
        ("employee_taxes", "bigint"),
        ("revenue", "bigint"),
        ("employees", "int"),
    ),
    period="year_quarter",
    csv_options=DEFAULT_CSV,
)

FEEDS = {spec.name: spec for spec in (GENERAL, FINANCIAL, TAX)}

# Names of the raw feed tables holding rows as read from CSV, by feed.
FEED_TABLES = {"general": "annual_reports", "financial": "report_elements", "tax": "quarterly_taxes"}
