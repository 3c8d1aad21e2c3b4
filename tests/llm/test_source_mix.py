import pytest
from pyspark.sql import functions as F

from auditlake.llm.source_mix import leaf_budgets, mix_sources, word_count


def shares(children, budget):
    """Split a budget by weight, one full child after another; children are (weight, capacity)."""
    given, open_ = [0.0] * len(children), list(range(len(children)))
    while open_:
        left = budget - sum(given[k] for k in range(len(children)) if k not in open_)
        rate = left / sum(children[k][0] for k in open_)
        full = [k for k in open_ if children[k][1] <= rate * children[k][0]]
        if not full:
            for k in open_:
                given[k] = rate * children[k][0]
            break
        for k in full:
            given[k] = children[k][1]
            open_.remove(k)
    return given


def test_shortages_go_to_siblings_first(spark):
    leaves = [("a", "x", 5.0, 10.0), ("a", "y", 1.0, 100.0), ("a", None, 1.0, 3.0), ("b", "x", 2.0, 4.0), ("b", "y", 2.0, 200.0), ("c", "x", 9.0, 5.0)]
    frame = spark.createDataFrame(leaves, "top string, low string, weight double, capacity double")
    for budget in (1.0, 60.0, 150.0, 1000.0):
        tops = ["a", "b", "c"]
        under = {t: [(w, c) for top, _, w, c in leaves if top == t] for t in tops}
        given = shares([(sum(w for w, _ in under[t]), sum(c for _, c in under[t])) for t in tops], min(budget, 322.0))
        want = [x for t, g in zip(tops, given, strict=True) for x in shares(under[t], g)]
        got = {r.leaf: r.budget for r in leaf_budgets(frame, ["top", "low"], budget).collect()}
        keys = ['{"level0":"%s"%s}' % (t, f',"level1":"{low}"' if low else "") for t, low, _, _ in leaves]
        assert [got[k] for k in keys] == pytest.approx(want)


def sample(docs, **more):
    levels = {"lang": F.col("lang"), "source": F.col("source")}
    return mix_sources(docs, levels, **more)


@pytest.fixture
def docs(spark):
    rows = [(k, "w " * (k % 9) + "w", None if k % 50 == 0 else "en", "big" if k % 10 else f"s{k % 3}", k % 7) for k in range(3000)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, leaf int")


def test_budget_is_filled_from_a_seeded_order(docs):
    words = F.sum(F.length("text") / 2 + 0.5)
    total = docs.agg(words).first()[0]
    got = sample(docs, budget_share=0.5, epochs=2, seed=4)
    assert got.columns == [*docs.columns, "epoch"]
    assert 0.97 * total / 2 < got.agg(words).first()[0] <= total / 2 + 1
    rows = {tuple(r) for r in got.collect()}
    assert rows == {tuple(r) for r in sample(docs.repartition(7), budget_share=0.5, epochs=2, seed=4).collect()}
    assert rows != {tuple(r) for r in sample(docs, budget_share=0.5, epochs=2, seed=5).collect()}
    by_leaf = {(r.lang, r.source): r for r in got.groupBy("lang", "source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("d")).collect()}
    small = by_leaf["en", "s1"]
    assert small.n > small.d and by_leaf["en", "big"].n == by_leaf["en", "big"].d  # a small source runs into a second epoch


def test_whole_corpus_and_odd_tables(spark, docs):
    assert sample(docs, budget_share=1.0, evenness=0.0).count() == 3000
    assert sample(docs.where("false"), budget_share=0.5).collect() == []
    odd = spark.createDataFrame([(1, None, None, None), (1, None, None, None), (None, "", "en", "x")], "doc_id long, text string, lang string, source string")
    assert sample(odd, budget_share=1.0).count() == 3


def test_words_of_scripts_without_spaces(spark):
    texts = spark.createDataFrame([("a b  c",), ("",), (None,), ("世界人権宣言 x",), ("été über",)], "text string")
    assert [r[0] for r in texts.select(word_count(F.col("text"))).collect()] == [4, 1, 1, 5, 2]
