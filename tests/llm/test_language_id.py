import os

from pyspark.sql import functions as F

from auditlake.llm.language_id import identify_languages


def test_accuracy_on_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    found = identify_languages(docs, docs.where(~held_out)).join(docs.where(held_out), "doc_id")
    right = found.where("text rlike '[a-z]'").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.max("score")).first()
    assert right[0] > 0.97 and right[1] <= 1


def test_odd_rows(spark):
    made = [(k, ("das ist ein gutes haus " if k % 2 else "the house is a good one ") * (k % 4 + 1), "de" if k % 2 else "en") for k in range(60)]
    odd = [(100, None, "de"), (101, "", None), (102, "12 !?", "en"), (103, "the good house " * 30_000, None), (103, "x", None), (None, "haus", "de")]
    docs = spark.createDataFrame([(*r, "s", 0.5) for r in made + odd], "doc_id long, text string, lang string, lang_pred string, score double")
    got = identify_languages(docs, docs).collect()
    assert len(got) == 66
    by_id = {r.doc_id: (r.lang_pred, r.score > 0.5) for r in got}
    assert all(by_id[i] == (lang, True) for i, _, lang in made)
    assert all(by_id[i] == ("und", False) for i in (100, 101, 102))
    assert ("en", True) in [(r.lang_pred, r.score > 0.5) for r in got if r.doc_id == 103]
    unlabelled = identify_languages(docs, docs.where("false")).collect()
    assert {(r.lang_pred, r.score) for r in unlabelled} == {("und", 0.0)}
    assert identify_languages(docs.where("false"), docs).collect() == []
