import os

import pytest

from corpus_pipeline import drop_exact_copies, drop_near_copies, keep_known_languages


@pytest.mark.parametrize("stage", [drop_exact_copies, drop_near_copies])
def test_null_and_repeated_ids_lose_no_text(spark, words, stage):
    a, b, c, d = [words(40) for _ in range(4)]
    rows = [(1, a), (2, a), (2, b), (None, a), (None, c), (None, c), (None, d), (3, d), (3, d)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    got = stage(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in got.collect()) == sorted([(1, a), (2, b), (0, c), (3, d)])


def test_only_learned_languages_stay(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).select("doc_id", "text", "lang")
    odd = [
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem. ",
        "Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью. ",
        "x 129 -- 88123 !! 00 == 77 ;; 1 2 3 4 5 6 7 ",
    ]
    more = spark.createDataFrame([(-1 - k, t * 4, None) for k, t in enumerate(odd)], docs.schema)
    kept = {r.doc_id for r in keep_known_languages(spark, docs.union(more), "").select("doc_id").collect()}
    clean = {r.doc_id for r in docs.where("text rlike '[a-z]'").select("doc_id").collect()}
    assert not kept & {-1, -2, -3}
    assert len(clean - kept) <= len(clean) / 1000
