"""Exact copies of texts, found through an extendible-hash index kept as shared files."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.session import ensure_checkpoint_dir, materialize

#: Bits of the finest directory; it never has more than 65,536 slots.
MOST_DEPTH = 16


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def bucket_directory(keys: DataFrame, capacity: int, least_depth: int) -> DataFrame:
    """Directory ``(slot, bucket)`` for the distinct hashes in ``keys.key``.

    A bucket owns the hashes that share its leading bits.  It starts with
    ``least_depth`` bits and is split, doubling the directory, until it holds
    at most ``capacity`` hashes or ``MOST_DEPTH`` is reached.  The counts of all
    depths come from one aggregate, so no split needs a pass of its own.
    """
    slot = F.shiftrightunsigned("key", 64 - MOST_DEPTH)
    slots = keys.groupBy(slot.alias("slot")).agg(F.count("*").alias("n"))
    depths = slots.select("slot", "n", F.explode(F.sequence(F.lit(least_depth), F.lit(MOST_DEPTH))).alias("depth"))
    lead = F.expr(f"shiftright(slot, {MOST_DEPTH} - depth)")
    fits = depths.groupBy("depth", lead.alias("lead")).agg(F.sum("n").alias("n"))
    fits = fits.where((F.col("n") <= capacity) | (F.col("depth") == MOST_DEPTH))
    shallowest = depths.select("slot", "depth", lead.alias("lead")).join(fits, ["depth", "lead"]).groupBy("slot")
    name = F.expr(f"lpad(conv(lead, 10, 2), depth, '0')")
    return shallowest.agg(F.min(F.struct("depth", "lead")).alias("at")).select("slot", "at.*").select("slot", name.alias("bucket"))


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1_000_000) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after each run of ASCII white
    space became one space; a null text counts as empty.  ``keep_id`` is the
    smallest id of the equal texts and ``kept`` marks its row.

    Every text gets a 64-bit hash.  Hashes that occur more than once have an
    entry in an index under the checkpoint folder, one folder per bucket of the
    extendible-hash directory.  The task that owns a bucket chains the different
    texts behind one hash by comparing their bytes.  Copies are counted before the
    shuffle, so a text that makes up much of the corpus is one row per task.

    Of rows that repeat both id and text one is marked as kept.  A null id is
    larger than any other.  Other columns are ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), normalised(F.col(text_col)).alias("text"))
    rows = rows.withColumn("key", F.xxhash64("text"))
    digests = materialize(rows.select("doc_id", "key", F.sha2("text", 256).alias("text_sha256")), "text-digests")
    repeated = materialize(digests.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "repeated-hashes")

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    directory = bucket_directory(repeated, capacity, min(MOST_DEPTH, max(1, (tasks - 1).bit_length())))
    slot = F.shiftrightunsigned("key", 64 - MOST_DEPTH)
    owned = repeated.withColumn("slot", slot).join(F.broadcast(directory), "slot").drop("slot")
    chains = rows.join(owned, "key").groupBy("bucket", "key", "text").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    index = f"{ensure_checkpoint_dir(spark).rstrip('/')}/tables/text-index-{uuid.uuid4().hex}"
    chains.withColumn("text_sha256", F.sha2("text", 256)).drop("text").repartition("bucket").write.partitionBy("bucket").parquet(index)
    chains = spark.read.schema("key long, keep_id long, group_size long, text_sha256 string").parquet(index).drop("bucket")

    first = F.row_number().over(Window.partitionBy("doc_id", "text_sha256").orderBy("key")) == 1
    keep = F.coalesce("keep_id", "doc_id")
    return digests.withColumn("first", first).join(chains, ["key", "text_sha256"], "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("first") & keep.eqNullSafe(F.col("doc_id"))).alias("kept"),
        "text_sha256",
    )
