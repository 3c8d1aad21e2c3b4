"""Turns raw documents into token ids for training, in stages that each read what the last one wrote."""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlake.llm.exact_copies import exact_copies
from auditlake.llm.language_id import UNKNOWN, identify_languages
from auditlake.llm.piece_bpe import encode_documents
from auditlake.llm.queries import mix_levels
from auditlake.llm.similar_texts import similar_texts
from auditlake.llm.source_mix import mix_sources
from auditlake.operators.lookup import bounded_broadcast
from auditlake.session import ensure_checkpoint_dir, materialize


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text in any language that the labels name; without labels, keep all.

    Null and empty texts go, repeated rows are judged alike.
    """
    if docs.where("lang is not null and text is not null").isEmpty():
        return docs
    whole = docs.select("text", F.struct("*").alias("document"))
    found = identify_languages(whole, docs, id_col="document", reject=True).where(F.col("lang_pred") != UNKNOWN)
    return found.select("document.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of equal texts, nulls last; null texts count as empty."""
    rows = _numbered(docs)
    return _first_of_each(rows, exact_copies(rows, id_col="_row").select("doc_id", "keep_id")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group linked by similar word shingles; texts without words stay."""
    rows = _numbered(docs)
    return _first_of_each(rows, similar_texts(rows, id_col="_row").select("doc_id", "class_id")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Even out the sources by leaving out a tenth of all words, mostly from the largest."""
    return mix_sources(docs, mix_levels(), budget_share=0.9).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return encode_documents(docs, file.read(), keep=("doc_id", "lang", "source"))


def _numbered(docs: DataFrame) -> DataFrame:
    """Add ``_row``, each row's place in the files it is read from, as ids may be null or repeated.

    The place stays the same however often and by whichever tasks the files are read.
    """
    try:
        files = docs.select(F.col("_metadata.file_path").alias("_file")).distinct()
    except AnalysisException:  # not read from files
        return _numbered(materialize(docs, "documents"))
    numbers = files.select("_file", F.row_number().over(Window.orderBy("_file")).cast("long").alias("_number"))
    row = F.shiftleft("_number", 33) + F.col("_index")
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_index"))
    return placed.join(bounded_broadcast(numbers, 1_000_000), "_file").select(*docs.columns, row.alias("_row"))


def _first_of_each(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Drop all rows but one of each group; ``groups`` has the number of each row and that of its group."""
    places = groups.toDF("_row", "_group").join(rows.select("_row", "doc_id"), "_row")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    first = places.groupBy("_group").agg(F.min(order)["_row"].alias("_first"), F.count("*").alias("_size")).where("_size > 1")
    dropped = places.join(first, "_group").where("_row != _first").select("_row")
    return rows.join(dropped, "_row", "left_anti")


STAGES = [
    ("languages", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written under the checkpoint folder and read again."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
