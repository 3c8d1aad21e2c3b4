"""Sampling a corpus to target weights on a tree of categories, such as domain, language and source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.session import materialize

#: Bits of the slots into which a leaf's shuffled order is cut to find where its budget ends.
SLOT_BITS = 12


def word_count(text: Column) -> Column:
    """Words between single spaces, at least one: a text's size where no tokenizer has run.

    Thai, Lao, Japanese and Chinese have no spaces; there two letters count as a word.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    spaces = F.length(text) - F.length(F.translate(text, " ", ""))
    letters = F.length(F.regexp_replace(text, r"[^\u0E00-\u0EFF\u3040-\u30FF\u3400-\u9FFF]++", ""))
    return (spaces + 1 + F.floor(letters / 2)).cast("long")


def _node(levels: list[Column]) -> Column:
    """Key of a tree node that is never null, also where its values are."""
    return F.to_json(F.struct(*[c.cast("string").alias(f"level{k}") for k, c in enumerate(levels)])) if levels else F.lit("{}")


def leaf_budgets(leaves: DataFrame, levels: list[str], budget: float) -> DataFrame:
    """Budget of each leaf: ``leaf, budget``.

    ``leaves`` has the level columns, ``weight`` and ``capacity`` for each
    leaf.  Weights add up towards the root, and the budget goes down from
    there.  The children of a node share its budget by weight, but none gets
    more than its leaves can supply; what a child can't use goes to its
    siblings by weight.  Only what all of them can't use is left to the level above.
    """
    supply = leaves.agg(F.sum("capacity")).first()[0] or 0.0
    given = None
    for depth in range(1, len(levels) + 1):
        path = [F.col(c) for c in levels[:depth]]
        nodes = leaves.groupBy(_node(path).alias("node"), _node(path[:-1]).alias("parent")).agg(
            F.sum("weight").alias("weight"), F.sum("capacity").alias("capacity")
        )
        if given is None:
            nodes = nodes.withColumn("given", F.lit(float(min(budget, supply))))
        else:
            nodes = nodes.join(given, "parent")
        # In this order children are filled one by one; the first that its share
        # doesn't fill sets the rate for itself and all after it.
        siblings = Window.partitionBy("parent")
        order = siblings.orderBy(F.try_divide("capacity", "weight").asc_nulls_last(), "node")
        used = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        nodes = nodes.withColumn("rate", F.greatest(F.coalesce(F.try_divide(F.col("given") - used, rest), F.lit(0.0)), F.lit(0.0)))
        short = F.col("capacity") <= F.col("rate") * F.col("weight")
        rate = F.max(F.when(~short, F.col("rate"))).over(siblings)
        share = F.when(short, F.col("capacity")).otherwise(rate * F.col("weight"))
        given = nodes.select(F.col("node").alias("parent"), share.alias("given"))
    return given.select(F.col("parent").alias("leaf"), F.col("given").alias("budget"))


def mix_sources(
    docs: DataFrame,
    levels: dict[str, Column],
    budget_share: float,
    evenness: float = 0.5,
    epochs: int = 1,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The rows of ``docs`` that fill a budget by target weights, with their ``epoch``.

    ``levels`` names the tree from its top, each level with its column.  The
    budget is ``budget_share`` of all words.  A leaf's weight is its number of
    words to the power ``1 - evenness``: 0 keeps the corpus as it is, 1 gives
    every leaf the same.  A leaf can supply its words ``epochs`` times.

    For each epoch a leaf's rows are put in an order drawn from the seed.  Full
    epochs take every row; the last takes the rows from the start of its order
    whose words still fit the budget.  The cut is found from word counts per
    slot of the order, and only the slot that holds it is sorted.

    Nulls are a category of their own.  A null or empty text counts as one
    word.  Rows with the same id stand at the same place of the order and are
    taken together.  Columns of ``docs`` pass through, whatever their names; a
    column named ``epoch`` is replaced.
    """
    leaf = _node(list(levels.values()))
    place = lambda epoch: F.xxhash64(F.lit(seed), epoch.cast("long"), F.col("id"))
    sized = materialize(
        docs.select(leaf.alias("leaf"), *[c.cast("string").alias(f"level{k}") for k, c in enumerate(levels.values())],
                    F.col(id_col).cast("string").alias("id"), word_count(F.col(text_col)).alias("words")),
        "words-per-document",
    )
    names = [f"level{k}" for k in range(len(levels))]
    leaves = materialize(sized.groupBy("leaf", *names).agg(F.sum("words").cast("double").alias("words")), "leaves")
    weighed = leaves.select(*names, F.pow("words", F.lit(1 - evenness)).alias("weight"), (F.col("words") * epochs).alias("capacity"))
    total = leaves.agg(F.sum("words")).first()[0] or 0.0
    plan = leaves.select("leaf", "words").join(leaf_budgets(weighed, names, total * budget_share), "leaf")
    full = F.floor(F.col("budget") / F.col("words") + 1e-9)
    plan = materialize(
        plan.select("leaf", full.alias("full"), (F.col("budget") - full * F.col("words")).alias("left")), "leaf-budgets"
    )

    partial = sized.join(plan.where("left >= 1"), "leaf").withColumn("place", place(F.col("full") + 1))
    partial = partial.withColumn("slot", F.shiftright("place", 64 - SLOT_BITS))
    before = F.sum("n").over(Window.partitionBy("leaf").orderBy("slot")) - F.col("n")
    slots = partial.groupBy("leaf", "left", "slot").agg(F.sum("words").alias("n")).withColumn("before", before)
    cut = slots.where("before <= left and before + n > left").select("leaf", "slot", "before")
    inside = F.sum("words").over(Window.partitionBy("leaf").orderBy("place")) + F.col("before")
    fitting = partial.join(cut, ["leaf", "slot"]).withColumn("upto", inside).where("upto <= left")
    ends = cut.join(fitting.groupBy("leaf").agg(F.max("place").alias("end")), "leaf", "left").select(
        "leaf", F.coalesce("end", F.try_subtract(F.shiftleft("slot", 64 - SLOT_BITS), F.lit(1))).alias("end")
    )
    plan = materialize(plan.join(ends, "leaf", "left"), "leaf-cuts")

    rows = docs.select(F.struct("*").alias("row"), leaf.alias("leaf"), F.col(id_col).cast("string").alias("id")).join(plan, "leaf")
    last = F.when(place(F.col("full") + 1) <= F.col("end"), F.col("full") + 1)
    every = F.when(F.col("full") > 0, F.sequence(F.lit(1).cast("long"), F.col("full"))).otherwise(F.array().cast("array<bigint>"))
    taken = rows.withColumn("epoch", F.explode(F.array_compact(F.concat(every, F.array(last)))))
    return taken.select(*[F.col("row").getField(c).alias(c) for c in docs.columns if c != "epoch"], F.col("epoch").cast("int"))
