"""Tax analyses over the staged tax feed and the tax fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.operators.lookup import bounded_broadcast


def yearly_tax_totals(tax_fact: DataFrame) -> DataFrame:
    """Per entity and year: distinct quarters, tax and turnover sums, largest head count."""
    return tax_fact.groupBy("entity_id", "year").agg(
        F.count_distinct("quarter").cast("int").alias("quarters"),
        F.sum("state_taxes").alias("state_taxes"),
        F.sum("labour_taxes").alias("labour_taxes"),
        F.sum("revenue").alias("revenue"),
        F.max("nr_employees").alias("max_employees"),
    )


def tax_totals_by_quarter(tax_fact: DataFrame) -> DataFrame:
    """Per calendar quarter: rows, entities and sums of taxes, turnover and head count."""
    return tax_fact.groupBy("year", "quarter").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("entity_id").alias("entities"),
        F.sum("state_taxes").alias("state_taxes"),
        F.sum("labour_taxes").alias("labour_taxes"),
        F.sum("revenue").alias("revenue"),
        F.sum("nr_employees").alias("employees"),
    )


def _with_activity(tax_fact: DataFrame, entities: DataFrame) -> DataFrame:
    return tax_fact.join(entities.select("entity_id", "emtak"), "entity_id", "inner")


def tax_totals_by_activity_year(tax_fact: DataFrame, entities: DataFrame) -> DataFrame:
    """Per field of activity (latest, NULL a group) and year: entities and sums."""
    return _with_activity(tax_fact, entities).groupBy("emtak", "year").agg(
        F.count_distinct("entity_id").alias("entities"),
        F.sum("state_taxes").alias("state_taxes"),
        F.sum("labour_taxes").alias("labour_taxes"),
        F.sum("revenue").alias("revenue"),
    )


def labour_tax_per_employee(tax_fact: DataFrame, entities: DataFrame) -> DataFrame:
    """Labour taxes per employee-quarter, per field of activity and year."""
    summed = _with_activity(tax_fact, entities).groupBy("emtak", "year").agg(
        F.sum("labour_taxes").alias("labour_taxes"),
        F.coalesce(F.sum("nr_employees"), F.lit(0)).cast("bigint").alias("employee_quarters"),
    )
    per = F.when((F.col("employee_quarters") != 0) & F.col("labour_taxes").isNotNull(), F.col("labour_taxes") / F.col("employee_quarters"))
    return summed.withColumn("per_employee", per.cast("double"))


def quarterly_tax_by_county(tax: DataFrame) -> DataFrame:
    """Per county (NULL a group) and quarter: rows, entities, turnover and state taxes."""
    return tax.groupBy("county", "year", "quarter").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("reg_code").alias("entities"),
        F.sum("revenue").alias("revenue"),
        F.sum("state_taxes").alias("state_taxes"),
    )


def yearly_revenue(tax_fact: DataFrame) -> DataFrame:
    """``entity_id, year, revenue``: sum of the year's tax revenue, NULL if all NULL."""
    return tax_fact.groupBy("entity_id", "year").agg(F.sum("revenue").alias("revenue"))


def revenue_growth(tax_fact: DataFrame, first_year: int = 2021, last_year: int = 2023) -> DataFrame:
    """Year-on-year change of each entity's tax-reported turnover."""
    yearly = yearly_revenue(tax_fact)
    current = yearly.where(F.col("year").between(first_year, last_year))
    previous = yearly.select("entity_id", (F.col("year") + 1).alias("year"), F.col("revenue").alias("prev_revenue"))
    pairs = current.join(previous, ["entity_id", "year"], "inner")
    growth = F.when(
        F.col("revenue").isNotNull() & F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") > 0),
        (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"),
    )
    return pairs.select("entity_id", "year", "revenue", "prev_revenue", growth.cast("double").alias("growth"))


def top_entities_by_revenue(tax_fact: DataFrame, n: int = 10, first_year: int = 2020, last_year: int = 2024) -> DataFrame:
    """The ``n`` largest yearly turnovers per year, ties at the boundary kept.

    The rank filter is planned as a per-partition group limit before the
    shuffle, so each year's window only sees candidate rows.
    """
    from pyspark.sql import Window

    yearly = yearly_revenue(tax_fact).where(F.col("revenue").isNotNull() & F.col("year").between(first_year, last_year))
    rank = F.rank().over(Window.partitionBy("year").orderBy(F.col("revenue").desc()))
    ranked = yearly.withColumn("rank", rank).where(F.col("rank") <= n)
    return ranked.select("year", "entity_id", F.col("rank").cast("int").alias("rank"), "revenue")


def vat_registration_share(tax: DataFrame) -> DataFrame:
    """Share of tax-paying entities registered for VAT per activity and quarter."""
    from auditlake.functions.flags import normalised_activity, safe_ratio

    rows = tax.where(F.col("reg_code").isNotNull())
    vat = F.lower(F.trim(F.col("sales_tax_reg"))) == "jah"
    group = ["emtak", "year", "quarter"]
    entities = rows.withColumn("emtak", normalised_activity(F.col("emtak_field"))).groupBy(*group, "reg_code").agg(
        F.max(F.coalesce(vat, F.lit(False)).cast("int")).alias("vat")
    )
    counted = entities.groupBy(*group).agg(F.count(F.lit(1)).alias("entities"), F.sum("vat").cast("bigint").alias("vat_entities"))
    return counted.withColumn("share", safe_ratio(F.col("vat_entities"), F.col("entities")))


def approx_entities_per_quarter(tax: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct registry codes per quarter."""
    return tax.groupBy("year", "quarter").agg(
        F.approx_count_distinct("reg_code", relative_sd).cast("double").alias("entities_estimate")
    )


def revenue_quantiles_by_activity(tax_fact: DataFrame, entities: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of entities' yearly turnover per activity."""
    yearly = yearly_revenue(tax_fact).where(F.col("revenue").isNotNull())
    withfield = yearly.join(entities.select("entity_id", "emtak"), "entity_id", "inner")
    q = F.percentile_approx("revenue", [0.5, 0.9], accuracy)
    agg = withfield.groupBy("emtak", "year").agg(F.count(F.lit(1)).alias("entities"), q.alias("q"))
    return agg.select("emtak", "year", "entities", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def element_value_quantiles(financial: DataFrame, elements: list[str], accuracy: int = 100_000) -> DataFrame:
    """Approximate median and 99th percentile of line-item values per recognised element."""
    rows = financial.where(F.col("element_value").isNotNull() & F.col("element_eng").isin(elements))
    q = F.percentile_approx("element_value", [0.5, 0.99], accuracy)
    agg = rows.groupBy("element_eng").agg(F.count(F.lit(1)).alias("line_items"), q.alias("q"))
    return agg.select("element_eng", "line_items", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"))


def entity_emtak_changes(tax: DataFrame) -> DataFrame:
    """Changes of field of activity between an entity's consecutive quarters with one."""
    from pyspark.sql import Window

    from auditlake.functions.flags import normalised_activity

    rows = tax.where(F.col("reg_code").isNotNull() & F.col("emtak_field").isNotNull())
    per_quarter = rows.groupBy("reg_code", "year", "quarter").agg(F.max(normalised_activity(F.col("emtak_field"))).alias("new_emtak"))
    order = Window.partitionBy("reg_code").orderBy("year", "quarter")
    with_prev = per_quarter.withColumn("old_emtak", F.lag("new_emtak").over(order))
    changed = with_prev.where(F.col("old_emtak").isNotNull() & (F.col("old_emtak") != F.col("new_emtak")))
    return changed.select("reg_code", "year", "quarter", "old_emtak", "new_emtak")


def entity_quarter_gaps(tax_fact: DataFrame) -> DataFrame:
    """Quarters missing from an entity's tax history between its first and last quarter.

    The quarters between are generated per entity from its own span, which is
    bounded by the feed's period range, and then anti-joined with those present.
    """
    index = F.col("year") * 4 + F.col("quarter") - 1
    present = tax_fact.select("entity_id", index.alias("q")).distinct()
    spans = present.groupBy("entity_id").agg(F.min("q").alias("lo"), F.max("q").alias("hi")).where(F.col("hi") - F.col("lo") > 1)
    between = spans.select("entity_id", F.explode(F.sequence(F.col("lo") + 1, F.col("hi") - 1)).alias("q"))
    missing = between.join(present, ["entity_id", "q"], "left_anti")
    return missing.select(
        "entity_id", F.floor(F.col("q") / 4).cast("int").alias("year"), (F.col("q") % 4 + 1).cast("int").alias("quarter")
    )


def _arrivals(tax: DataFrame, listing: DataFrame) -> DataFrame:
    from auditlake.plans.quality import LISTING_MAX_ROWS

    files = bounded_broadcast(listing.select(F.col("path").alias("source_file"), "modified_at"), LISTING_MAX_ROWS)
    return tax.where(F.col("reg_code").isNotNull()).join(files, "source_file", "left")


def tax_latest_delivery(tax: DataFrame, listing: DataFrame) -> DataFrame:
    """Tax rows with each entity quarter taken only from its latest delivered file.

    One pass: the latest (arrival, path) is found per entity quarter with a
    window over that key, whose groups hold one row per delivery and repeat.
    """
    from pyspark.sql import Window

    rows = _arrivals(tax, listing)
    key = Window.partitionBy("reg_code", "year", "quarter")
    latest = F.max(F.struct("modified_at", "source_file")).over(key)
    kept = rows.withColumn("_latest", latest).where(F.col("_latest.source_file") == F.col("source_file"))
    return kept.select(*tax.columns).distinct()


def tax_restatements(tax: DataFrame, listing: DataFrame) -> DataFrame:
    """Measures that changed between the earliest and latest delivery of an entity quarter.

    One pass over the staged rows: distinct rows per (key, file), then windows
    over the key (a handful of deliveries each) pick the first and last file,
    and one aggregate per key puts the two versions side by side.  Keys with
    more than one distinct row in either file are left out.
    """
    from pyspark.sql import Window

    measures = ["state_taxes", "employee_taxes", "revenue", "employees"]
    key = ["reg_code", "year", "quarter"]
    # Few keys come in more than one file; only their rows are compared in full.
    files = tax.groupBy(*key).agg(F.min("source_file").alias("_a"), F.max("source_file").alias("_b")).where("_a < _b")
    rows = _arrivals(tax.join(files.drop("_a", "_b"), key, "left_semi"), listing).distinct()
    per_file = rows.groupBy(*key, "source_file", "modified_at").agg(
        F.count(F.lit(1)).alias("versions"), F.first(F.struct(*measures)).alias("m")
    )
    over_key = Window.partitionBy(*key)
    delivery = F.struct("modified_at", "source_file")
    marked = (
        per_file.withColumn("files", F.count(F.lit(1)).over(over_key))
        .withColumn("first", F.min(delivery).over(over_key))
        .withColumn("last", F.max(delivery).over(over_key))
        .where(F.col("files") > 1)
    )
    is_first = F.col("source_file") == F.col("first.source_file")
    is_last = F.col("source_file") == F.col("last.source_file")
    ends = marked.where(is_first | is_last).groupBy(*key).agg(
        F.max(F.when(is_first, F.struct(F.col("versions"), F.col("source_file"), F.col("m")))).alias("old"),
        F.max(F.when(is_last, F.struct(F.col("versions"), F.col("source_file"), F.col("m")))).alias("new"),
    )
    single = ends.where((F.col("old.versions") == 1) & (F.col("new.versions") == 1))
    long = single.select(
        *key,
        F.col("old.source_file").alias("old_file"),
        F.col("new.source_file").alias("new_file"),
        F.explode(F.array(*[
            F.struct(
                F.lit(m).alias("measure"),
                F.col(f"old.m.{m}").cast("bigint").alias("old_value"),
                F.col(f"new.m.{m}").cast("bigint").alias("new_value"),
            )
            for m in measures
        ])).alias("c"),
    )
    changed = long.where(~F.col("c.old_value").eqNullSafe(F.col("c.new_value")))
    return changed.select(*key, "c.measure", "c.old_value", "c.new_value", "old_file", "new_file")
