"""Finding the entity behind tax rows without a registry code, by its name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions.flags import safe_ratio

#: What must agree besides the name; null agrees with null.
TRAITS = ["type", "emtak", "county"]
SEARCH = ["name", *TRAITS]


def search_rows(tax: DataFrame) -> DataFrame:
    """``quarter_id, year, quarter, reg_code, name, type, emtak, county`` of rows with a name, texts trimmed and in upper case."""
    plain = lambda source, name: F.upper(F.trim(source)).alias(name)
    return tax.where("entity_name is not null").select(
        (F.col("year") * 4 + F.col("quarter")).alias("quarter_id"), "year", "quarter", plain("reg_code", "reg_code"),
        plain("entity_name", "name"), plain("entity_type", "type"), plain("emtak_field", "emtak"), "county",
    )


def _with_shortened(rows: DataFrame) -> DataFrame:
    """Add ``mark``, a hash of traits and name, once for the whole name and once without each letter.

    Names at most one edit apart always share a mark.
    """
    without = F.transform(
        F.sequence(F.lit(0), F.length("name")),
        lambda k: F.xxhash64(*TRAITS, F.col("county").isNull(), F.concat(F.substr("name", F.lit(1), F.greatest(k - 1, F.lit(0))), F.substr("name", k + 1))),
    )
    return rows.withColumn("mark", F.explode(F.array_distinct(without)))


def find_entities(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``candidates`` and ``proposed_code`` to the distinct quarters, names and traits of ``wanted``.

    Both arguments are ``search_rows``.  Candidates are the codes of ``known`` rows of
    other quarters with the same traits and a name at most one edit away; a
    single candidate is proposed.  Each distinct name is searched once for all quarters.  Codes that
    occur in one quarter only are counted by quarter, so a name that many
    entities share adds a number, not a list.
    """
    index = known.where("reg_code is not null").groupBy("reg_code", *SEARCH).agg(F.min("quarter_id").alias("first"), F.max("quarter_id").alias("last"))
    names = wanted.select(*SEARCH).distinct()
    left = _with_shortened(names).select("mark", *[F.col(c).alias(f"wanted_{c}") for c in SEARCH])
    same = F.levenshtein("wanted_name", "name", 1) >= 0
    for trait in TRAITS:
        same = same & F.col(f"wanted_{trait}").eqNullSafe(F.col(trait))
    wanted_columns = [f"wanted_{c}" for c in SEARCH]
    found = left.join(_with_shortened(index), "mark").where(same)
    found = found.groupBy(*wanted_columns, "reg_code").agg(F.min("first").alias("first"), F.max("last").alias("last"))

    only = F.when(F.col("first") == F.col("last"), F.col("first"))
    counts = found.groupBy(*wanted_columns, only.alias("only")).agg(F.count("*").alias("n"), F.min("reg_code").alias("code"))
    lists = counts.groupBy(*[F.col(f"wanted_{c}").alias(f"found_{c}") for c in SEARCH]).agg(F.collect_list(F.struct("only", "n", "code")).alias("lists"))
    quarters = wanted.select("quarter_id", "year", "quarter", *SEARCH).distinct()
    matches = F.lit(True)
    for column in SEARCH:
        matches = matches & F.col(column).eqNullSafe(F.col(f"found_{column}"))
    others = F.filter("lists", lambda part: ~part["only"].eqNullSafe(F.col("quarter_id")))
    joined = quarters.join(lists, matches, "left").withColumn("others", others)
    total = F.aggregate("others", F.lit(0).cast("long"), lambda sum_, part: sum_ + part["n"])
    joined = joined.withColumn("candidates", F.coalesce(total, F.lit(0).cast("long")))
    return joined.select("year", "quarter", *SEARCH, "candidates", F.when(F.col("candidates") == 1, F.col("others")[0]["code"]).alias("proposed_code"))


def search_precision(known: DataFrame, misspell: Callable[[Column], Column]) -> DataFrame:
    """Per quarter, the share of right proposals when rows with a code are misspelt and searched as if it were unknown."""
    rows = known.where("reg_code is not null").withColumn("name", misspell(F.col("name")))
    proposals = find_entities(rows, known)
    key = ["year", "quarter", *SEARCH]
    counted = rows.groupBy("reg_code", *key).agg(F.count("*").alias("rows"))
    same = F.lit(True)
    for column in key:
        same = same & counted[column].eqNullSafe(proposals[column])
    joined = counted.join(proposals, same).where("proposed_code is not null").select(counted["year"], counted["quarter"], "rows", "reg_code", "proposed_code")
    right = F.sum(F.when(F.col("reg_code") == F.col("proposed_code"), F.col("rows")).otherwise(0))
    return joined.groupBy("year", "quarter").agg(safe_ratio(right, F.sum("rows")).alias("precision"))
