"""Audit duty by size thresholds, submission delays and backlog, and entity history."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions.flags import AUDITED_LABEL, safe_ratio
from auditlake.operators.latest import latest_per_key

SIZE_CLASSES = ["mikro", "väike", "keskmine", "suur"]


def _is_audited() -> Column:
    return F.max(F.coalesce(F.col("audited") == AUDITED_LABEL, F.lit(False)))


def _count(flags: list[Column]) -> Column:
    """How many conditions hold; an unknown one doesn't."""
    return reduce(lambda a, b: a + b, [F.coalesce(flag, F.lit(False)).cast("int") for flag in flags])


def _head_counts(tax: DataFrame) -> DataFrame:
    """Largest head count of each registry code and year."""
    rows = tax.where(F.col("reg_code").isNotNull())
    return rows.groupBy("reg_code", F.col("year").alias("fiscal_year")).agg(F.max("employees").alias("employees"))


def required_audits(general: DataFrame, pivot: DataFrame, tax: DataFrame, limits: DataFrame) -> DataFrame:
    """Per registry code and fiscal year: its size, whether that made an audit a duty, and whether there was one.

    An audit is a duty where at least two of revenue, assets and head count lie above
    the year's limits.  ``required`` is null where unknown values could decide it.
    """
    rows = general.where(F.col("reg_code").isNotNull() & F.col("fiscal_year").isNotNull())
    entity_year = ["reg_code", "fiscal_year"]
    audited = rows.groupBy(*entity_year).agg(_is_audited().alias("audited"))
    sizes = pivot.select("report_id", "revenue", "assets").where("report_id is not null")
    reports = rows.select(*entity_year, "report_id").distinct().join(sizes, "report_id")
    amounts = reports.groupBy(*entity_year).agg(F.max("revenue").alias("revenue"), F.max("assets").alias("assets"))
    known = audited.join(amounts, entity_year, "left").join(_head_counts(tax), entity_year, "left")
    year = limits.select(F.col("fiscal_year").cast("int").alias("fiscal_year"), "audit_revenue", "audit_assets", "audit_employees")
    known = known.join(year, "fiscal_year", "left")
    measures = ["revenue", "assets", "employees"]
    exceeded = F.when(F.col("audit_revenue").isNotNull(), _count([F.col(m) > F.col(f"audit_{m}") for m in measures]))
    unknown = _count([F.col(m).isNull() for m in measures])
    required = F.when(F.col("exceeded") >= 2, True).when(F.col("exceeded") + unknown < 2, False)
    return known.withColumn("exceeded", exceeded).select(*entity_year, *measures, "exceeded", required.alias("required"), "audited")


def fixed_threshold_effect(required: DataFrame, latest_tax: DataFrame, limits: DataFrame, first_year: int = 2017) -> DataFrame:
    """Per field of activity and year: entities under the audit duty only because limits didn't follow prices."""
    measures = ["revenue", "assets", "employees", "exceeded"]
    rows = required.where(F.col("fiscal_year") >= first_year).dropna(subset=measures)
    year = limits.select(F.col("fiscal_year").cast("int").alias("fiscal_year"), "price_index", "audit_revenue", "audit_assets", "audit_employees")
    rows = rows.join(year, "fiscal_year").join(latest_tax.select("reg_code", "emtak"), "reg_code", "left")
    # Both sides times 100, so that the raised limit stays a whole number.
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    raised = [wide(m) * 100 > wide(f"audit_{m}") * F.col("price_index") for m in ("revenue", "assets")]
    indexed = _count([*raised, F.col("employees") > F.col("audit_employees")]) >= 2
    counted = rows.withColumn("indexed", indexed).groupBy("fiscal_year", "emtak").agg(
        F.count("*").alias("entities"),
        F.count_if("required").alias("required_entities"),
        F.count_if("indexed").alias("indexed_entities"),
        F.count_if(F.col("required") & ~F.col("indexed")).alias("fixed_effect"),
    )
    counted = counted.withColumn("share", safe_ratio(F.col("fixed_effect"), F.col("entities")))
    rank = F.rank().over(Window.partitionBy("fiscal_year").orderBy(F.col("share").desc()))
    return counted.withColumn("rank", rank.cast("int"))


def audit_size_classes(general: DataFrame, pivot: DataFrame, tax: DataFrame, limits: DataFrame) -> DataFrame:
    """Per fiscal year and declared size category: audited reports whose figures suggest another class."""
    rows = general.where(F.col("audited") == AUDITED_LABEL)
    reports = rows.select("report_id", "reg_code", "fiscal_year", "report_category").distinct()
    classes = SIZE_CLASSES[:3]
    columns = dict(zip(classes, ("micro", "small", "medium"), strict=True))
    measures = ["revenue", "assets", "employees"]
    year = limits.select(F.col("fiscal_year").cast("int").alias("fiscal_year"), *[f"{c}_{m}" for c in columns.values() for m in measures])
    sized = (
        reports.join(pivot.select("report_id", "revenue", "assets"), "report_id", "left")
        .join(_head_counts(tax), ["reg_code", "fiscal_year"], "left").join(year, "fiscal_year", "left")
    )
    suggested = F.lit(len(classes))
    for place in reversed(range(len(classes))):
        over = _count([F.col(m) > F.col(f"{columns[classes[place]]}_{m}") for m in measures])
        suggested = F.when(over <= 1, F.lit(place)).otherwise(suggested)
    declared = F.array_position(F.array(*[F.lit(c) for c in SIZE_CLASSES]), F.col("report_category")) - 1
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in (*measures, "micro_revenue")]) & (declared >= 0)
    apart = F.when(complete, suggested - declared)
    counted = sized.withColumn("apart", apart).groupBy("fiscal_year", "report_category").agg(
        F.count("*").alias("audited_reports"),
        F.count("apart").alias("classified"),
        F.count_if(F.col("apart") < 0).alias("suggests_smaller"),
        F.count_if(F.col("apart") > 0).alias("suggests_larger"),
    )
    return counted.withColumn("outside_share", safe_ratio(F.col("suggests_smaller") + F.col("suggests_larger"), F.col("classified")))


def audit_delay_effect(general: DataFrame) -> DataFrame:
    """Days from period end to submission against the entity's year before, by change of audit status."""
    rows = general.dropna(subset=["reg_code", "fiscal_year", "period_end", "submission_date"])
    delay = F.min(F.datediff("submission_date", "period_end"))
    years = rows.groupBy("reg_code", F.col("fiscal_year").cast("long").alias("year")).agg(delay.alias("delay"), _is_audited().alias("audited_now"))
    before = years.select("reg_code", (F.col("year") + 1).alias("year"), F.col("delay").alias("earlier"), F.col("audited_now").alias("audited_before"))
    return years.join(before, ["reg_code", "year"]).groupBy(F.col("year").cast("int").alias("fiscal_year"), "audited_before", "audited_now").agg(
        F.count("*").alias("entities"), F.avg("delay").alias("avg_delay"), F.avg(F.col("delay") - F.col("earlier")).alias("avg_change")
    )


def submission_backlog(general: DataFrame) -> DataFrame:
    """Reports due but not yet submitted at the end of each month.

    A report counts from the month of its period end up to the month before its
    submission.  Both ends are summed per month first, so the running totals
    go over one row for each month.
    """
    rows = general.dropna(subset=["report_id", "period_end", "submission_date"])
    reports = rows.groupBy("report_id").agg(
        F.min("period_end").alias("due"), F.min("submission_date").alias("done"), _is_audited().alias("audited")
    )
    day = F.datediff("due", F.lit("1970-01-01").cast("date")).cast("long")
    # A report submitted before the end of its period's month was never outstanding.
    waiting = reports.select(F.last_day("due").alias("start"), F.last_day("done").alias("stop"), "audited", day.alias("day"))
    change = lambda month, sign: waiting.where("start < stop").select(
        F.col(month).alias("month_end"), F.lit(sign).alias("n"), (F.col("audited").cast("int") * sign).alias("a"), (F.col("day") * sign).alias("d")
    )
    changes = change("start", 1).unionByName(change("stop", -1)).groupBy("month_end").agg(*[F.sum(c).alias(c) for c in ("n", "a", "d")])
    span = waiting.agg(F.min("start").alias("first"), F.max("stop").alias("last")).where("first <= last")
    months = span.select(F.explode(F.sequence(F.trunc("first", "month"), F.trunc("last", "month"), F.expr("interval 1 month"))).alias("month"))
    months = months.select(F.last_day("month").alias("month_end")).join(changes, "month_end", "left")
    upto = Window.orderBy("month_end").rowsBetween(Window.unboundedPreceding, 0)
    total = {c: F.coalesce(F.sum(c).over(upto), F.lit(0)) for c in ("n", "a", "d")}
    now = F.datediff("month_end", F.lit("1970-01-01").cast("date"))
    return months.select("month_end", *[v.alias(k) for k, v in total.items()]).select(
        "month_end", F.col("n").alias("outstanding"), F.col("a").alias("outstanding_audited"),
        F.when(F.col("n") > 0, now - F.col("d") / F.col("n")).alias("avg_days"),
    )


def entity_history(tax: DataFrame) -> DataFrame:
    """One row per entity and stretch of quarters in which name, type and field of activity stayed the same.

    Case and outer spaces make no difference.  The windows run over an
    entity's quarters, one row each.
    """
    known = tax.where(F.col("reg_code").isNotNull())
    keyed = known.select(F.struct("reg_code", "year", "quarter").alias("k"), "entity_name", "entity_type", "emtak_field")
    parts = {"name": "entity_name", "type": "entity_type", "emtak": "emtak_field"}
    quarters = latest_per_key(keyed, "k", list(parts.values()), parts).select("k.*", *parts)
    by_time = Window.partitionBy("reg_code").orderBy("year", "quarter")
    plain = F.struct(*[F.lower(F.trim(c)).alias(c) for c in parts])
    starts = F.coalesce(~plain.eqNullSafe(F.lag(plain).over(by_time)), F.lit(True))
    first_day = F.make_date("year", F.col("quarter") * 3 - 2, F.lit(1))
    marked = quarters.withColumn("start", starts.cast("int")).withColumn("version", F.sum("start").over(by_time).cast("int"))
    versions = marked.withColumn("day", first_day).groupBy("reg_code", "version").agg(
        F.max(F.struct("day", *parts)).alias("last"), F.min("day").alias("valid_from")
    )
    following = F.lead("valid_from").over(Window.partitionBy("reg_code").orderBy("version"))
    return versions.select("reg_code", "version", *[f"last.{c}" for c in parts], "valid_from", F.date_sub(following, 1).alias("valid_to"))
