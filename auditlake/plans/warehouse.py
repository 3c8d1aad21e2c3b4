"""The full build: three feeds in, star schema out.

Staging is written first (see ``staging.ingest``); the models are then built
from the staged tables, each in a new folder.  Only when all five are complete do
they count, together: a build that breaks off leaves the last one in use.  The catalog then
names them ``star_schema.<table>``.  The entity dimension is written once and read back for
the report dimension and the tax fact, which therefore share its keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from auditlake.plans import calendar as cal
from auditlake.plans import star
from auditlake.plans.staging import check_file_names, ingest, register_table
from auditlake.sources.feeds import FEEDS
from auditlake.versions import VersionedTables

STAR_SCHEMA = "star_schema"
MODELS = ["date_dim", "entity_dim", "fy_report_dim", "tax_fact", "financial_performance_fact"]


def star_schema(spark: SparkSession, warehouse: str) -> VersionedTables:
    """The stored star schema of a warehouse."""
    return VersionedTables(spark, f"{warehouse}/{STAR_SCHEMA}.db")


def read_star_schema(spark: SparkSession, warehouse: str) -> dict[str, DataFrame]:
    """The five tables of the last complete build."""
    tables = star_schema(spark, warehouse)
    files = tables.latest()["files"]
    return {name: spark.read.parquet(f"{tables.root}/{name}/{files[name][name]}") for name in MODELS}


def build_warehouse(spark: SparkSession, raw_feeds: dict[str, DataFrame], warehouse: str) -> DataFrame:
    """Ingest the three feeds, write the five models and return their row counts."""
    for name, raw in raw_feeds.items():
        check_file_names(raw, FEEDS[name])
    staged = {name: ingest(spark, raw_feeds[name], FEEDS[name], warehouse) for name in ("general", "financial", "tax")}
    load, folders = star_schema(spark, warehouse).begin(), {}

    def write(name: str, rows: DataFrame) -> DataFrame:
        folders[name] = load.replace_whole(name, rows)
        return spark.read.parquet(folders[name])

    dates = write("date_dim", cal.date_dim(spark))
    entities = write("entity_dim", star.entity_dim(staged["general"], staged["tax"]))
    reports = write("fy_report_dim", star.fy_report_dim(staged["general"], entities, dates))
    write("tax_fact", star.tax_fact(staged["tax"], entities, dates))
    write("financial_performance_fact", star.financial_performance_fact(staged["financial"], reports))
    load.publish()
    written = read_star_schema(spark, warehouse)
    for name, rows in written.items():
        register_table(spark, f"{STAR_SCHEMA}.{name}", rows.schema, folders[name])
    counts = [(name, rows.count()) for name, rows in written.items()]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
