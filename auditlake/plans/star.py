"""Star schema: entity and report dimensions, tax and financial facts.

Each model is a function from DataFrames to a DataFrame.  The dimensions carry
dense surrogate keys numbered in a stated order, so the same input always gives
the same keys; the facts that do not need their own key are also available
without it, which spares analyses a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions.flags import audited_flag
from auditlake.operators.keys import asc_nulls_last, with_row_numbers
from auditlake.operators.latest import latest_per_key
from auditlake.operators.lookup import bounded_broadcast
from auditlake.operators.pivot import pivot_elements
from auditlake.plans.calendar import CALENDAR_DAYS, CALENDAR_START, calendar_years

# Element ids of the report line items and the fact columns they fill, in
# output order.  "Deprecation..." is the spelling the model matches (sic).
FINANCIAL_ELEMENTS = [
    ("CurrentAssets", "current_assets"),
    ("CurrentLiabilities", "current_liabilities"),
    ("NonCurrentAssets", "non_current_assets"),
    ("NonCurrentLiabilities", "non_current_liabilities"),
    ("Revenue", "revenue"),
    ("TotalAnnualPeriodProfitLoss", "profit_loss"),
    ("TotalProfitLoss", "total_profit_loss"),
    ("LaborExpense", "labour_expense"),
    ("DeprecationAndImpairmentLossReversal", "deprecation_impairment"),
    ("CashAndCashEquivalents", "cash"),
    ("Equity", "equity"),
    ("IssuedCapital", "issued_capital"),
    ("Assets", "assets"),
]
MEASURES = [column for _, column in FINANCIAL_ELEMENTS]

# Lookup tables derived from the calendar stay below this many rows.
CALENDAR_KEYS_MAX_ROWS = 100_000

ENTITY_COLUMNS = ["entity_id", "reg_code", "legal_form", "status", "name", "type", "emtak"]


def latest_report_per_entity(general: DataFrame) -> DataFrame:
    """``reg_code, legal_form, status`` from each code's most recently submitted report.

    Latest by submission date, then fiscal year, report id, legal form and
    status, all descending with NULLs losing.
    """
    return latest_per_key(
        general,
        "reg_code",
        ["submission_date", "fiscal_year", "report_id", "legal_form", "status"],
        {"legal_form": "legal_form", "status": "status"},
    )


def latest_tax_per_entity(tax: DataFrame) -> DataFrame:
    """``reg_code, name, type, emtak`` from each code's most recent tax quarter.

    Latest by year, then quarter; ties to the greater name, type and field of
    activity, NULLs losing.
    """
    return latest_per_key(
        tax,
        "reg_code",
        ["year", "quarter", "entity_name", "entity_type", "emtak_field"],
        {"name": "entity_name", "type": "entity_type", "emtak": "emtak_field"},
    )


def entity_rows(general: DataFrame, tax: DataFrame) -> DataFrame:
    """Entities from both feeds, full outer on ``reg_code``, before numbering.

    NULL codes never match, so each feed's NULL-code row stays separate.
    """
    reports = latest_report_per_entity(general)
    taxes = latest_tax_per_entity(tax)
    merged = reports.alias("l").join(taxes.alias("t"), F.col("l.reg_code") == F.col("t.reg_code"), "full")
    return merged.select(
        F.coalesce(F.col("l.reg_code"), F.col("t.reg_code")).alias("reg_code"),
        F.col("l.legal_form"),
        F.col("l.status"),
        F.col("t.name"),
        F.col("t.type"),
        F.col("t.emtak"),
    )


def entity_dim(general: DataFrame, tax: DataFrame) -> DataFrame:
    """Entity dimension with ``entity_id`` 1..N by registry code (NULLs last),
    then the attributes, ascending with NULLs last."""
    rows = entity_rows(general, tax)
    return with_row_numbers(rows, asc_nulls_last(ENTITY_COLUMNS[1:]), "entity_id")


def entity_keys(entities: DataFrame) -> DataFrame:
    """``reg_code, entity_id`` of entities that have a code (only those can match)."""
    return entities.where(F.col("reg_code").isNotNull()).select("reg_code", "entity_id")


def with_entity(rows: DataFrame, entities: DataFrame | None) -> DataFrame:
    """Rows with a registry code and their ``entity_id``.

    Every code is in the entity dimension exactly once.  Where no result shows
    the dimension's key, ``entities`` is None and the code itself is the key,
    which saves building the dimension.
    """
    if entities is None:
        return rows.where(F.col("reg_code").isNotNull()).withColumn("entity_id", F.col("reg_code"))
    return rows.join(entity_keys(entities), "reg_code", "inner")


def fy_report_dim(general: DataFrame, entities: DataFrame | None, calendar: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each accepted report whose code is in the entity dimension, not deduplicated, and the staged columns in ``keep``.

    ``fiscal_year_id`` is the calendar key of 1 January of the fiscal year, NULL
    outside the calendar; ``audited`` is true only for the exact label ``Jah``.
    """
    from auditlake.plans.calendar import year_start_keys

    years = year_start_keys(calendar).withColumnRenamed("date_id", "fiscal_year_id")
    years = bounded_broadcast(years, CALENDAR_KEYS_MAX_ROWS, calendar_years(CALENDAR_START, CALENDAR_DAYS))
    reports = with_entity(general, entities)
    with_year = reports.join(years, "fiscal_year", "left")
    return with_year.select(
        F.col("report_id").alias("fy_report_id"),
        "entity_id",
        F.col("fiscal_year_id").cast("bigint").alias("fiscal_year_id"),
        "fiscal_year",
        "period_start",
        "period_end",
        "submission_date",
        audited_flag(F.col("audited")).alias("audited"),
        "audit_type",
        "audit_decision",
        *keep,
    )


def tax_fact_rows(tax: DataFrame, entities: DataFrame | None, calendar: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Tax fact without its own key: every accepted row with an entity, quarter key
    and renamed measures, then the staged columns in ``keep``; repeats and double deliveries stay."""
    from auditlake.plans.calendar import quarter_start_keys

    quarters = bounded_broadcast(quarter_start_keys(calendar), CALENDAR_KEYS_MAX_ROWS, 4 * calendar_years())
    rows = with_entity(tax, entities).join(quarters, ["year", "quarter"], "left")
    return rows.select(
        "entity_id",
        F.col("date_id").cast("bigint").alias("date_id"),
        "year",
        "quarter",
        "state_taxes",
        F.col("employee_taxes").alias("labour_taxes"),
        "revenue",
        F.col("employees").alias("nr_employees"),
        *keep,
    )


TAX_FACT_ORDER = ["entity_id", "year", "quarter", "state_taxes", "labour_taxes", "revenue", "nr_employees"]


def tax_fact(tax: DataFrame, entities: DataFrame, calendar: DataFrame) -> DataFrame:
    """Tax fact with ``tax_data_id`` 1..N by entity, period and measures (NULLs last)."""
    return with_row_numbers(tax_fact_rows(tax, entities, calendar), asc_nulls_last(TAX_FACT_ORDER), "tax_data_id")


def pivot_financials(financial: DataFrame) -> DataFrame:
    """One row per report id (NULL is one group) with the thirteen measures.

    Table type and year are ignored, so repeated elements collapse by maximum.
    """
    return pivot_elements(financial, "report_id", "element_eng", "element_value", FINANCIAL_ELEMENTS)


def financial_performance_rows(financial: DataFrame, reports: DataFrame) -> DataFrame:
    """Pivoted reports matched to the report dimension, before numbering.

    Inner match: line items without a report are dropped and a report id
    repeated in the dimension repeats its row.
    """
    wide = pivot_financials(financial)
    ids = reports.select("fy_report_id")
    matched = wide.join(ids, wide["report_id"] == ids["fy_report_id"], "inner")
    return matched.select("fy_report_id", *MEASURES)


def financial_performance_fact(financial: DataFrame, reports: DataFrame) -> DataFrame:
    """Financial fact with ``financial_performance_id`` 1..N by report id."""
    rows = financial_performance_rows(financial, reports)
    return with_row_numbers(rows, asc_nulls_last(["fy_report_id"] + MEASURES), "financial_performance_id")
