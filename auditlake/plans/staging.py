"""Staging: load a raw feed into a typed table, keyed by source file.

One call per feed: check the file names (fail before any write), write the
accepted and the rejected rows together, partitioned by source file with
dynamic partition overwrite (so loading a file again replaces all its earlier
rows and a rerun over the same files changes nothing), export the staging
table as a Parquet folder and expose it as a view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from auditlake.functions.periods import financial_year, tax_year_quarter
from auditlake.operators.validate import ACCEPTED, OUTCOME, REASON, REJECTED, selected_files, selected_rows, validated_rows
from auditlake.session import open_folders
from auditlake.sources.feeds import SOURCE_FILE, FeedSpec

STAGING = "staging"
#: Partition column of staging folders: the source file, which is also an ordinary column.
PARTITION = "file"


def staging_path(warehouse: str, table: str, namespace: str = STAGING) -> str:
    return f"{warehouse}/{namespace}.db/{table}"


def rejects_table(spec: FeedSpec) -> str:
    return f"{spec.table}_rejects"


def export_path(warehouse: str, table: str) -> str:
    return f"{warehouse}/exports/{table}"


def view_name(spec: FeedSpec) -> str:
    return f"staging_{spec.table}"


def _valid_period(spec: FeedSpec):
    path = F.col(SOURCE_FILE)
    if spec.period == "year":
        return financial_year(path).isNotNull()
    if spec.period == "year_quarter":
        return tax_year_quarter(path)[0].isNotNull()
    return F.lit(True)


def check_file_names(raw: DataFrame, spec: FeedSpec) -> None:
    """Fail when the name of a selected file gives no period; only such names reach the driver."""
    bad = selected_rows(raw).where(~_valid_period(spec)).select(SOURCE_FILE).distinct().limit(10).collect()
    if bad:
        raise ValueError(f"{spec.name} feed: file names without a valid period: {sorted(r[0] for r in bad)}")


def _ensure_folder(spark: SparkSession, path: str) -> None:
    """Create ``path`` when missing, so a table with no rows yet can be named."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def _location(spark: SparkSession, name: str) -> str | None:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"] if rows else None


def register_table(spark: SparkSession, name: str, schema: StructType, path: str) -> None:
    """Name ``path``, with all folders in it, as external Parquet table ``name``; an existing name is re-pointed.

    Dropping an external table removes only the catalog entry, never files.
    """
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name.split('.')[0]}")
    _ensure_folder(spark, path)
    if spark.catalog.tableExists(name):
        location = _location(spark, name) or ""
        if location.rstrip("/").split(":", 1)[-1].lstrip("/") != path.rstrip("/").split(":", 1)[-1].lstrip("/"):
            spark.sql(f"DROP TABLE {name}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE {name}")


def write_outcomes(validated: DataFrame, feed_root: str) -> None:
    """Write validated rows partitioned by source file, the outcome being a column.

    A file's accepted and rejected rows share its partition, so a file that is
    loaded again replaces all that its earlier copy left.
    """
    _replace_files(validated.withColumn(PARTITION, F.col(SOURCE_FILE)), feed_root)


def _replace_files(rows: DataFrame, path: str, mode: str = "dynamic") -> None:
    """Write rows to the folders of their files.  Each task writes what it has read, so a large file is never gathered."""
    with open_folders(rows.sparkSession):
        rows.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(PARTITION).parquet(path)


def staged_schema(spec: FeedSpec) -> StructType:
    """Schema of a feed's staging table (typed fields, period, ``source_file``)."""
    types = {"string": StringType(), "int": IntegerType(), "bigint": LongType(), "date": DateType()}
    fields = [StructField(name, types[dtype], True) for name, dtype in spec.fields]
    fields += [StructField(c, IntegerType(), True) for c in spec.staged_columns() if c in ("year", "quarter")]
    return StructType(fields + [StructField(SOURCE_FILE, StringType(), True)])


def stored_schema(spec: FeedSpec) -> StructType:
    """Schema of the staging folder: staged columns, then what describes a rejected row."""
    return StructType(staged_schema(spec).fields + [StructField(c, StringType(), True) for c in ("feed", REASON, "raw_text", OUTCOME)])


def read_staged(spark: SparkSession, feed_root: str, spec: FeedSpec, files: DataFrame | None = None) -> DataFrame:
    """Accepted rows of a staging folder, of the given files only if there are any given."""
    rows = spark.read.schema(stored_schema(spec).add(PARTITION, "string")).parquet(feed_root).where(F.col(OUTCOME) == ACCEPTED)
    if files is not None:
        rows = rows.join(files, PARTITION, "left_semi")
    return rows.select(staged_schema(spec).names)


def ingest(spark: SparkSession, raw: DataFrame, spec: FeedSpec, warehouse: str, namespace: str = STAGING) -> DataFrame:
    """Load ``raw`` into ``<namespace>.<table>`` and its quarantine in one pass.

    Returns the staged rows of the files just loaded.
    """
    files = selected_files(raw)
    check_file_names(files, spec)
    feed_root = staging_path(warehouse, spec.table, namespace)
    write_outcomes(validated_rows(raw, spec, files), feed_root)
    register_outcomes(spark, spec, feed_root, namespace)
    loaded = files.withColumnRenamed(SOURCE_FILE, PARTITION)
    export_staged(spark, feed_root, spec, loaded, export_path(warehouse, spec.table))
    return read_staged(spark, feed_root, spec, loaded)


def export_staged(spark: SparkSession, feed_root: str, spec: FeedSpec, files: DataFrame, exported: str) -> None:
    """Bring the plain Parquet export of a staging table up to date and expose it as a view.

    Only the given files are written.  The whole export is written anew where one of
    them has no accepted rows left, as nothing would replace its old rows.
    """
    _ensure_folder(spark, exported)
    schema = staged_schema(spec)
    named = lambda rows: rows.withColumn(PARTITION, F.col(SOURCE_FILE))
    new = read_staged(spark, feed_root, spec, files)
    old = spark.read.schema(StructType([*schema.fields, StructField(PARTITION, StringType(), True)])).parquet(exported)
    emptied = old.select(PARTITION).distinct().join(files, PARTITION, "left_semi").join(named(new).select(PARTITION).distinct(), PARTITION, "left_anti")
    if emptied.isEmpty():
        _replace_files(named(new), exported)
    else:
        _replace_files(named(read_staged(spark, feed_root, spec)), exported, "static")
    spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(exported).createOrReplaceTempView(view_name(spec))


def register_outcomes(spark: SparkSession, spec: FeedSpec, feed_root: str, namespace: str = STAGING) -> None:
    """Catalog names: all loaded rows as a table, the staging table and its quarantine as views of it."""
    stored = f"{namespace}.{spec.table}_loaded"
    register_table(spark, stored, stored_schema(spec), feed_root)
    views = {spec.table: (staged_schema(spec).names, ACCEPTED), rejects_table(spec): (["feed", REASON, "raw_text", SOURCE_FILE], REJECTED)}
    for name, (columns, outcome) in views.items():
        spark.sql(f"CREATE OR REPLACE VIEW {namespace}.{name} AS SELECT {', '.join(columns)} FROM {stored} WHERE {OUTCOME} = '{outcome}'")
