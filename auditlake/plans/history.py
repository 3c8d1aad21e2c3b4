"""What staging held after each earlier load, and when each entity first appeared."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.operators.keys import with_row_numbers
from auditlake.operators.validate import ACCEPTED, OUTCOME, accepted_rows, validated_rows
from auditlake.plans.staging import check_file_names, stored_schema
from auditlake.sources.feeds import FEEDS, SOURCE_FILE
from auditlake.versions import FILE, VersionedTables, written_folder


def load_history(tables: VersionedTables, feed: str, deliveries: list[tuple[DataFrame, dict[str, date]]]) -> None:
    """Load deliveries that arrived in the past, one published load for each day.

    Each delivery has its raw rows and the day on which each of its files arrived,
    also those without rows.  All files of a delivery are written at once; the
    loads then only say which versions were current.
    """
    spec, arrived = FEEDS[feed], []
    for raw, days in deliveries:
        check_file_names(raw, spec)
        folders = tables.write(spec.table, validated_rows(raw, spec).withColumn(FILE, F.col(SOURCE_FILE)), scanned=True)
        arrived += [(day, number, name, folders.get(name)) for number, (name, day) in enumerate(days.items()) if name.endswith(".csv")]
    for day in sorted({a[0] for a in arrived}):
        load = tables.begin()
        load.take_up(spec.table, {name: folder for at, _, name, folder in arrived if at == day})
        load.publish(day=day.isoformat())


def audit_counts_history(tables: VersionedTables) -> DataFrame:
    """Per load day, fiscal year and raw audit label: the accepted reports that staging held then.

    Every version of a file is counted once, whatever the number of loads it was current in.
    """
    spark, spec = tables.spark, FEEDS["general"]
    current = [(load["about"]["day"], folder) for load in tables.loads() for folder in load["files"].get(spec.table, {}).values() if folder]
    rows = tables.read_versions(spec.table, stored_schema(spec)).where(F.col(OUTCOME) == ACCEPTED)
    counts = rows.groupBy("written", "fiscal_year", "audited").agg(F.count("*").alias("count")).withColumn("folder", written_folder(F.col("written")))
    loads = spark.createDataFrame(current, "day string, folder string")
    return loads.join(counts, "folder").groupBy(F.to_date("day").alias("loaded_on"), "fiscal_year", "audited").agg(F.sum("count").alias("count"))


def extend_register(register: DataFrame, sightings: DataFrame) -> DataFrame:
    """New entries ``reg_code, entity_key, first_file, first_loaded`` for codes that the register lacks.

    ``sightings`` has ``reg_code, path, modified_at`` of loads later than all in the
    register.  Codes get the next numbers in the order of the load that brought
    them, then by code, as if the files had been loaded one by one.  Null codes get none.
    """
    last = register.agg(F.coalesce(F.max("entity_key"), F.lit(0))).first()[0]
    first = sightings.where("reg_code is not null").groupBy("reg_code").agg(F.min(F.struct("modified_at", "path")).alias("first"))
    new = first.join(register, "reg_code", "left_anti").select("reg_code", F.col("first.path").alias("first_file"), F.col("first.modified_at").alias("first_loaded"))
    order = [F.col(c).asc() for c in ("first_loaded", "first_file", "reg_code")]
    numbered = with_row_numbers(new, order, "entity_key")
    return numbered.select("reg_code", (F.col("entity_key") + last).alias("entity_key"), "first_file", "first_loaded")


def sighted_codes(raw: DataFrame, feed: str, listing: DataFrame) -> DataFrame:
    """Distinct ``reg_code, path, modified_at`` of a delivery's accepted rows; ``listing`` tells when each file arrived."""
    codes = accepted_rows(raw, FEEDS[feed]).select("reg_code", F.col(SOURCE_FILE).alias("path")).distinct()
    return codes.join(listing.where(F.col("feed") == feed).select("path", "modified_at"), "path").select("reg_code", "path", "modified_at")


def entity_key_register(tables: VersionedTables, first: DataFrame, again: DataFrame, redelivered: DataFrame, batches: int = 3) -> DataFrame:
    """Lasting entity keys after all loads, and whether each code still occurs in the latest delivery of any file.

    ``first`` and ``again`` are the codes sighted in each file's first and second
    delivery, ``redelivered`` the ``path`` of all files that came twice, some
    of them empty.  The register is stored between ``batches`` of loads, and each adds only new entities.
    """
    schema = "reg_code string, entity_key bigint, first_file string, first_loaded timestamp_ntz"
    schema = tables.spark.createDataFrame([], schema).schema
    sightings = first.union(again)
    times = [r[0] for r in sightings.select("modified_at").distinct().orderBy("modified_at").collect()]
    ends = [times[len(times) * k // batches - 1] for k in range(1, batches + 1)] if len(times) >= batches else times[-1:]
    start = None
    for end in ends:
        load = tables.begin()
        part = sightings.where(F.col("modified_at") <= end) if start is None else sightings.where((F.col("modified_at") > start) & (F.col("modified_at") <= end))
        new = extend_register(load.read("entity_register", schema), part)
        load.replace("entity_register", new.withColumn(FILE, F.lit(f"load-{load.number}")))
        load.publish(loaded_until=str(end))
        start = end
    latest = first.join(redelivered.select("path"), "path", "left_anti").select("reg_code").union(again.select("reg_code")).distinct()
    current = latest.where("reg_code is not null").withColumn("current", F.lit(True))
    return tables.read("entity_register", schema).join(current, "reg_code", "left").withColumn("current", F.coalesce("current", F.lit(False)))
