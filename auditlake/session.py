"""Session settings the jobs rely on."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings that suit these jobs at any scale: adaptive execution coalesces small
# shuffle partitions and splits skewed ones (hot registry codes and reports).
# The shuffle partition count is an upper bound that adaptive execution merges
# down to about the advisory size, so it can be set for the largest input
# (the line-item feed) without harming the small aggregates.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting one only where none is set.

    A cluster names its shared checkpoint folder in ``spark.checkpoint.dir``;
    that is used as given.  Without it the folder ``checkpoints`` under the
    session's warehouse directory is used, which is shared storage whenever
    the warehouse is.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    folder = configured or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints"
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def warehouse_dir(spark: SparkSession) -> str:
    """The session's warehouse directory, where staging and star tables live."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


#: A task that writes more folders than this sorts the rows of the rest by folder.
OPEN_FOLDERS = 64


@contextmanager
def open_folders(spark: SparkSession) -> Iterator[None]:
    """Tasks that write partition folders meanwhile keep them open side by side, instead of sorting all their rows by folder first."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, str(OPEN_FOLDERS))
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table under the checkpoint folder and read it back.

    This cuts the lineage like ``checkpoint()``: later actions read the written
    rows, so nothing nondeterministic (sampled range boundaries, row
    positions) is recomputed, and a lost executor costs a re-read rather than
    a recomputation.  Unlike an RDD checkpoint the table is columnar and
    carries size statistics, so joins against it are planned with its real
    size.  Each call writes a new folder.
    """
    import uuid

    spark = df.sparkSession
    folder = ensure_checkpoint_dir(spark).rstrip("/")
    path = f"{folder}/tables/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
