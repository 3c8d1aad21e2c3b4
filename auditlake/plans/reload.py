"""What loading files again would change in staging, before it is done."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.operators.validate import ACCEPTED, OUTCOME, selected_files, validated_rows
from auditlake.sources.feeds import FEEDS, SOURCE_FILE, FeedSpec

#: Fields by which a corrected row is recognised as the same record.
RECORD_KEYS = {"general": ["report_id"], "financial": ["report_id", "table_type", "element_eng"], "tax": ["reg_code"]}


def feed_reload_diff(loaded: DataFrame, again: DataFrame, spec: FeedSpec) -> DataFrame:
    """One row per file of ``again``: rows unchanged, changed, added and removed, and rejects before and after.

    Both arguments hold raw rows, which are typed and validated as on loading.  Equal
    rows pair off one to one.  Of the rest, old and new rows with the same record
    key pair off as changed, and what is left was removed or added.
    """
    files = selected_files(again)
    accepted = F.col(OUTCOME) == ACCEPTED

    def counted(raw: DataFrame, old: int) -> DataFrame:
        # The fields of rejected rows mean nothing, so all of a file's rejects count as equal.
        fields = [F.when(accepted, F.col(c)).alias(c) for c in spec.columns]
        return validated_rows(raw, spec, files).select(SOURCE_FILE, OUTCOME, *fields, F.lit(old).alias("old"), F.lit(1 - old).alias("new"))

    rows = counted(loaded.join(files, SOURCE_FILE, "left_semi"), 1).unionByName(counted(again, 0))
    equal = rows.groupBy(SOURCE_FILE, OUTCOME, *spec.columns).agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    same = F.least("old", "new")
    records = equal.groupBy(SOURCE_FILE, OUTCOME, *RECORD_KEYS[spec.name]).agg(
        F.sum(same).alias("same"), F.sum("old").alias("old"), F.sum("new").alias("new")
    )
    paired = F.least("old", "new")
    count = lambda which, n: F.sum(F.when(which, n).otherwise(0))
    return records.groupBy(F.lit(spec.name).alias("feed"), SOURCE_FILE).agg(
        count(accepted, F.col("same")).alias("unchanged"),
        count(accepted, paired - F.col("same")).alias("changed"),
        count(accepted, F.col("new") - paired).alias("added"),
        count(accepted, F.col("old") - paired).alias("removed"),
        count(~accepted, F.col("old")).alias("rejected_before"),
        count(~accepted, F.col("new")).alias("rejected_after"),
    )


def staging_reload_diff(loaded: dict[str, DataFrame], again: dict[str, DataFrame]) -> DataFrame:
    """``feed_reload_diff`` of every feed, both arguments holding raw rows by feed."""
    return reduce(DataFrame.unionByName, [feed_reload_diff(loaded[name], again[name], FEEDS[name]) for name in again])
