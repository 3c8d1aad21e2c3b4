"""Readers for raw feeds and the feed file listing.

A raw feed is a DataFrame of text fields in file order plus ``source_file``,
the feed-relative path of the file each row came from.  It comes either from a
folder of CSV files (``read_feed_csv``) or from a table that already holds such
rows (``read_table``).
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.sources.feeds import SOURCE_FILE, FeedSpec

CORRUPT = "_corrupt_record"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _folder_path(spark: SparkSession, folder: str) -> str:
    """Decoded path component of a folder, as qualified by its file system."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hadoop_path).toUri().getPath().rstrip("/")


def _decoded_path(uri):
    """Path component of a file URI column, percent-decoded.

    ``url_decode`` turns "+" into a space, so literal plus signs are protected first.
    """
    without_scheme = F.regexp_replace(uri, r"^[A-Za-z][A-Za-z0-9+.\-]*:(//[^/]*)?", "")
    return F.url_decode(F.regexp_replace(without_scheme, r"\+", "%2B"))


def relative_to(spark: SparkSession, folder: str, uri):
    """Column with the path of ``uri`` relative to ``folder``."""
    root = _folder_path(spark, folder) + "/"
    path = _decoded_path(uri)
    return F.when(path.startswith(root), F.substring(path, len(root) + 1, 1 << 20)).otherwise(path)


def delivered_name(path: str) -> str:
    """Name of the file that a path below a feed folder belongs to.

    A file that Spark wrote in parts, partitioned by ``source_file``, goes by the
    name that its folder gives.
    """
    written = re.fullmatch(f"(?:.*/)?{SOURCE_FILE}=([^/]+)/part-[^/]*", path, re.DOTALL)
    return unquote(written[1]) if written else path


def with_source_file(rows: DataFrame, spark: SparkSession, folder: str, columns: list[str]) -> DataFrame:
    """The given columns of rows read from files, and ``source_file``, worked out once for each file."""
    # Spark lists a local file as file:///x, but names it file:/x in its rows.
    listed = {spelt for uri in rows.inputFiles() for spelt in (uri, uri.replace(":///", ":/", 1))}
    uris = spark.createDataFrame([(uri,) for uri in sorted(listed)], "_uri string")
    names = uris.select("_uri", relative_source_file(spark, folder, F.col("_uri")).alias("_name"))
    placed = rows.select(*columns, F.col("_metadata.file_path").alias("_uri")).join(F.broadcast(names), "_uri", "left")
    return placed.select(*columns, F.coalesce("_name", relative_source_file(spark, folder, F.col("_uri"))).alias(SOURCE_FILE))


def relative_source_file(spark: SparkSession, folder: str, uri=None):
    """Column with the feed-relative, percent-decoded path of each row's file, named as ``delivered_name`` does."""
    path = relative_to(spark, folder, F.col("_metadata.file_path") if uri is None else uri)
    written = F.regexp_extract(path, f"(?:^|/){SOURCE_FILE}=([^/]+)/part-[^/]*$", 1)
    return F.when(written == "", path).otherwise(F.url_decode(F.replace(written, F.lit("+"), F.lit("%2B"))))


def literal_paths(spark: SparkSession, folder: str, files: list[str]) -> list[str]:
    """Paths of files below a folder, or of the folders with their parts, as patterns that match only themselves."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found, start = [f.getPath().getName() for f in fs.listStatus(path)], f"{SOURCE_FILE}="
    parts = {unquote(name.removeprefix(start)): name for name in found if name.startswith(start)}
    return [f"{folder}/" + re.sub(r"([][{}*?\\])", r"\\\1", parts.get(name, name)) for name in files]


def read_feed_csv(spark: SparkSession, folder: str, spec: FeedSpec, options: dict | None = None, files: list[str] | None = None) -> DataFrame:
    """Read every ``*.csv`` file under ``folder`` (recursively), or only the given files, as a raw feed.

    Fields bind by position to ``spec``'s names, all as text.  Rows with the
    wrong number of fields keep their line in ``_corrupt_record`` so the
    validator can reject them.  Names are matched case-sensitively, so
    ``DATA.CSV`` and ``notes.txt`` are not read.  Files are split across tasks;
    ``multiLine`` stays off unless the caller's dialect needs it.
    """
    schema = spec.raw_schema().add(CORRUPT, "string")
    reader = (
        spark.read.schema(schema)
        .options(**{**spec.csv_options, **(options or {})})
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("columnPruning", "false")
        .option("pathGlobFilter", "*.csv")
        .option("recursiveFileLookup", "true")
    )
    df = reader.csv(folder if files is None else literal_paths(spark, folder, files))
    return with_source_file(df, spark, folder, [*spec.columns, CORRUPT])


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Listing of a feed folder: ``path`` (feed-relative), ``size_bytes``, ``modified_at``.

    Uses the binary-file source without its content column, so no file body is
    read; only the file system listing is distributed into a DataFrame.
    """
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
        .select(F.col("_metadata.file_path").alias("uri"), "length", "modificationTime")
    )
    return listing.select(
        relative_to(spark, folder, F.col("uri")).alias("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
    )


def source_files(listing: DataFrame) -> DataFrame:
    """Files a feed job loads: paths ending in ``.csv``, case-sensitive.

    Names that break the period rules are still selected; the ingest jobs
    check them and fail.  Columns of the listing are kept unchanged.
    """
    columns = ["feed", "path", "size_bytes", "modified_at"]
    ordered = [c for c in columns if c in listing.columns] + [c for c in listing.columns if c not in columns]
    return listing.where(F.col("path").endswith(".csv")).select(*ordered)
