"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["annual_reports", "report_elements", "quarterly_taxes", "feed_files", "published_counts"]
TABLES += ["annual_reports_again", "report_elements_again", "quarterly_taxes_again", "feed_files_again"]


def duck_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x).__name__), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


SPARK_TYPES = {"BIGINT": "bigint", "INTEGER": "int", "VARCHAR": "string", "DOUBLE": "double", "DATE": "date",
               "BOOLEAN": "boolean", "TIMESTAMP": "timestamp_ntz"}


def assert_same(spark_df, duck_rel):
    cols = list(duck_rel.columns)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    types = [SPARK_TYPES.get(str(t), str(t)) for t in duck_rel.types]
    assert [f.dataType.simpleString() for f in spark_df.schema.fields] == types
    got = sorted(rows_of_spark(spark_df), key=_key)
    want = sorted([tuple(_norm(v) for v in r) for r in duck_rel.fetchall()], key=_key)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
