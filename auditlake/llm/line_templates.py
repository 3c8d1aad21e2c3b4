"""Removal of lines that recur across documents, apart from their variable fields."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.session import materialize

FIELD = "<*>"
#: Lines of one leaf that are merged in one go.
PART = 50_000


def merge_lines(lines: list[str], depth: int, alike: float) -> list[str]:
    """The template of each line; all lines have the same number of tokens and the same first ones.

    A line joins the first template with which it shares enough of the tokens after the
    leading ones; where they differ the template gets a variable field.
    """
    templates: list[list[str]] = []
    own = []
    for line in lines:
        tokens = line.split(" ")
        rest = max(1, len(tokens) - depth)
        for k, template in enumerate(templates):
            same = sum(a == b for a, b in zip(template[depth:], tokens[depth:], strict=True))
            if same >= alike * rest:
                templates[k] = [a if a == b else FIELD for a, b in zip(template, tokens, strict=True)]
                own.append(k)
                break
        else:
            own.append(len(templates))
            templates.append(tokens)
    return [" ".join(templates[k]) for k in own]


def _merged(rows: DataFrame, depth: int, alike: float) -> DataFrame:
    """Add ``template`` to rows of ``leaf, part, line``; each leaf and part is merged on its own."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, lines = None, []

        def made() -> pa.RecordBatch:
            columns = [pa.array([key[0]] * len(lines), pa.int64()), pa.array(lines), pa.array(merge_lines(lines, depth, alike))]
            return pa.RecordBatch.from_arrays(columns, names=["leaf", "line", "template"])

        for batch in batches:
            for leaf, part, line in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if (leaf, part) != key:
                    if lines:
                        yield made()
                    key, lines = (leaf, part), []
                lines.append(line)
        if lines:
            yield made()

    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.select("leaf", "part", "line").repartition(parts, "leaf", "part").sortWithinPartitions("leaf", "part", "line")
    return placed.mapInArrow(run, "leaf long, line string, template string")


def drop_recurring_lines(
    docs: DataFrame,
    least_documents: int = 10,
    depth: int = 3,
    alike: float = 0.6,
    long_line: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: its id, the text without recurring lines, and ``n_dropped``.

    Tokens that hold a digit are variable fields.  Lines go down a tree of fixed
    depth, by number of tokens and then by the first ``depth`` tokens.  In a leaf, lines that
    agree in at least ``alike`` of the other tokens form a template.  Lines whose template occurs in
    ``least_documents`` different texts or more are dropped.

    Short lines may recur by chance, long ones do not.  A template of ``long_line`` tokens or more,
    of which at least ``alike`` are not fields, counts from its second text on.
    Below ``least_documents`` texts it is a passage rather than a notice, so one text keeps it.

    Copies of a text count as one.  Blank lines always stay.  A null text stays
    null, with nothing dropped.  Other columns are ignored.

    Only leaves with enough lines or texts are read further, which loses nothing.  Equal
    lines are counted before the shuffle, and large leaves are merged in parts and
    then once more from the parts' templates.
    """
    docs = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text")).withColumn("text_key", F.xxhash64("text"))
    lines = docs.select("text_key", F.explode(F.array_distinct(F.split("text", "\n"))).alias("raw")).where(F.col("raw").rlike(r"\S"))
    masked = F.regexp_replace(F.regexp_replace("raw", r"(?<!\S)[^\s\d]*+\d\S*+", FIELD), r"\s+", " ")
    plain = ~F.col("raw").rlike(r"[\d\t\x0B\f\r]") & ~F.col("raw").contains("  ")  # masking would change nothing
    lines = lines.withColumn("line", F.trim(F.when(plain, F.col("raw")).otherwise(masked)))
    spaces = F.length("line") - F.length(F.replace("line", F.lit(" "), F.lit("")))
    lines = lines.withColumn("leaf", F.xxhash64(spaces, F.substring_index("line", " ", depth)))
    shared = (F.max(spaces) + 1 >= long_line) & (F.min("text_key") < F.max("text_key"))
    leaves = lines.groupBy("leaf").agg(F.count("*").alias("n"), shared.alias("shared"))
    busy = materialize(leaves.where((F.col("n") >= least_documents) | F.col("shared")).select("leaf", "n"), "busy-leaves")
    kept = materialize(  # shared leaves grow with the corpus, too many to broadcast
        lines.join(busy.hint("merge"), "leaf").select("text_key", "leaf", "n", "line", F.xxhash64("raw").alias("raw_key")), "busy-lines"
    )
    part = F.pmod(F.xxhash64("line"), F.ceil(F.col("n") / PART)).cast("int")
    first = materialize(_merged(kept.select("leaf", part.alias("part"), "line").distinct(), depth, alike), "line-templates")
    again = first.select("leaf", F.lit(0).alias("part"), F.col("template").alias("line")).distinct()
    final = _merged(again, depth, alike).select("leaf", F.col("line").alias("template"), F.col("template").alias("final"))
    tokens = F.split("final", " ")
    fixed = F.size(F.filter(tokens, lambda token: token != FIELD))
    long = (F.size(tokens) >= long_line) & (fixed >= alike * F.size(tokens))
    final = first.join(final, ["leaf", "template"]).select("leaf", "line", F.xxhash64("leaf", "final").alias("template"), long.alias("long"))
    known = kept.join(final, ["leaf", "line"]).select("text_key", "raw_key", "template", "long").distinct()
    known = materialize(known, "lines-with-template")
    recurring = known.select("text_key", "template", "long").distinct().groupBy("template", "long")
    recurring = recurring.agg(F.count("*").alias("n"), F.min("text_key").alias("keeper"))
    recurring = recurring.where((F.col("n") >= least_documents) | (F.col("long") & (F.col("n") > 1))).drop("long")
    gone = (F.col("n") >= least_documents) | (F.col("text_key") != F.col("keeper"))
    drop = known.join(recurring, "template").where(gone).groupBy("text_key").agg(F.collect_set("raw_key").alias("drop"))
    split = F.split("text", "\n")
    left = F.when(F.col("drop").isNull(), split).otherwise(F.filter(split, lambda line: ~F.array_contains("drop", F.xxhash64(line))))
    return docs.join(drop, "text_key", "left").select(
        id_col, F.array_join(left, "\n").alias("text"), F.coalesce(F.size(split) - F.size(left), F.lit(0)).alias("n_dropped")
    )
