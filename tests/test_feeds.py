"""Feed reading and validation: the dirty CSV case, file names, reloads."""

import os

import pytest
from pyspark.sql import functions as F

from auditlake.operators.validate import accepted_rows, rejected_rows
from auditlake.plans.quality import file_name_periods
from auditlake.plans.staging import ingest
from auditlake.sources.feeds import DEFAULT_CSV, FINANCIAL, TAX, FeedSpec
from auditlake.sources.readers import list_files, read_feed_csv, source_files

DIRTY = FeedSpec(name="dirty", table="dirty", fields=(("k", "string"), ("v", "bigint"), ("w", "string")), period="none", csv_options=DEFAULT_CSV)

# A made-up CSV file with deliberately broken lines.
DIRTY_LINES = [
    "k;v;w",
    "a;1;x",
    "b;oops;x",
    "c;3",
    "d;4;x;extra",
    "e;12.5;x",
    "f;3000000000;x",
    "g;;x",
    'h;"";x',
    "i; 7;x",
    '"j""q";8;"x;y"',
    "m;-12.9;x",
]


@pytest.fixture
def dirty_folder(scratch_dir):
    folder = os.path.join(scratch_dir, "feed")
    os.makedirs(os.path.join(folder, "2024-01"))
    with open(os.path.join(folder, "2024-01", "dirty.csv"), "w") as f:
        f.write("\n".join(DIRTY_LINES) + "\n")
    for other in ("notes.txt", "DATA.CSV"):
        with open(os.path.join(folder, other), "w") as f:
            f.write("k;v;w\nz;1;x\n")
    return folder


def test_dirty_csv_keeps_eight_and_rejects_three(spark, dirty_folder):
    raw = read_feed_csv(spark, dirty_folder, DIRTY)
    accepted = accepted_rows(raw, DIRTY)
    kept = {r.k: (r.v, r.w) for r in accepted.collect()}
    assert kept == {
        "a": (1, "x"), "e": (12, "x"), "f": (3000000000, "x"), "g": (None, "x"), "h": (None, "x"),
        "i": (7, "x"), 'j"q': (8, "x;y"), "m": (-12, "x"),
    }
    # The same rows survive whichever columns a query selects.
    assert accepted.select("k").count() == 8 and accepted.count() == 8
    reasons = sorted((r.reason, r.source_file) for r in rejected_rows(raw, DIRTY).collect())
    assert reasons == [("field_count", "2024-01/dirty.csv"), ("field_count", "2024-01/dirty.csv"), ("v", "2024-01/dirty.csv")]
    assert {r.source_file for r in accepted.collect()} == {"2024-01/dirty.csv"}


def test_listing_selects_csv_only(spark, dirty_folder):
    paths = sorted(r.path for r in source_files(list_files(spark, dirty_folder).withColumn("feed", F.lit("x"))).collect())
    assert paths == ["2024-01/dirty.csv"]


def test_file_name_periods(spark):
    listing = spark.createDataFrame(
        [
            ("tax", "2024-01/tasutud_maksud_2023_iv_kvartal.csv"),
            ("tax", "tasutud_maksud_2020_II_kvartal.csv"),
            ("tax", "2021_i_kvartal.csv"),
            ("tax", "tasutud_maksud_2023_v_kvartal.csv"),
            ("tax", "tasutud_maksud_2023_kvartal.csv"),
            ("financial", "4.2023_elements.csv"),
            ("financial", "2022_elements.csv"),
            ("financial", "2024.csv"),
            ("financial", "elements.csv"),
            ("general", "general_2020.csv"),
            ("financial", "DATA.CSV"),
            ("tax", "notes.txt"),
        ],
        "feed string, path string",
    ).withColumn("size_bytes", F.lit(1).cast("bigint")).withColumn("modified_at", F.current_timestamp().cast("timestamp_ntz"))
    got = {r.path: (r.year, r.quarter, r.valid) for r in file_name_periods(listing).collect()}
    assert got == {
        "2024-01/tasutud_maksud_2023_iv_kvartal.csv": (2023, 4, True),
        "tasutud_maksud_2020_II_kvartal.csv": (2020, 2, True),
        "2021_i_kvartal.csv": (2021, 1, True),
        "tasutud_maksud_2023_v_kvartal.csv": (None, None, False),
        "tasutud_maksud_2023_kvartal.csv": (None, None, False),
        "4.2023_elements.csv": (2023, None, True),
        "2022_elements.csv": (2022, None, True),
        "2024.csv": (2024, None, True),
        "elements.csv": (None, None, False),
        "general_2020.csv": (None, None, True),
    }


def _tax_raw(spark, source_file):
    # Made-up tax rows for the test.
    rows = [("10000001", "Test OÜ", "Äriühing", None, "TRADE", "3", "10", "20", "30.7", "2", source_file),
            ("10000002", "Other OÜ", "Äriühing", "jah", None, "tundmatu", "1", "2", "3", "1", source_file)]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in TAX.columns + ["source_file"]))


def test_bad_file_name_fails_before_any_write(spark, scratch_dir):
    raw = _tax_raw(spark, "2024-11/tasutud_maksud_2024_v_kvartal.csv")
    with pytest.raises(ValueError, match="period"):
        ingest(spark, raw, TAX, os.path.join(scratch_dir, "wh"))
    assert not os.path.exists(os.path.join(scratch_dir, "wh"))
    with pytest.raises(Exception):
        accepted_rows(raw, TAX).collect()


def test_ingest_is_idempotent_and_complete(spark, scratch_dir):
    warehouse = os.path.join(scratch_dir, "wh")
    raw = _tax_raw(spark, "2024-04/tasutud_maksud_2024_i_kvartal.csv")
    first = sorted(tuple(r) for r in ingest(spark, raw, TAX, warehouse).collect())
    second = sorted(tuple(r) for r in ingest(spark, raw, TAX, warehouse).collect())
    assert first == second
    assert first == [("10000001", "Test OÜ", "Äriühing", None, "TRADE", 3, 10, 20, 30, 2, 2024, 1, "2024-04/tasutud_maksud_2024_i_kvartal.csv")]
    rejects = spark.table("staging.tax_data_rejects").collect()
    assert [(r.reason, r.feed) for r in rejects] == [("county", "tax")]
    assert spark.table("staging.tax_data").count() == 1


def test_financial_year_from_name(spark):
    raw = spark.createDataFrame(
        [("R1", "t", "x", "Revenue", "1 234", "4.2021_report_elements.csv"), ("R1", "t", "x", "Revenue", "-5.5", "2022_report_elements.csv")],
        "report_id string, table_type string, element_est string, element_eng string, element_value string, source_file string",
    )
    assert [(r.element_value, r.year) for r in accepted_rows(raw, FINANCIAL).collect()] == [(-5, 2022)]
    assert [r.reason for r in rejected_rows(raw, FINANCIAL).collect()] == ["element_value"]


def test_reload_replaces_accepted_and_rejected_rows(spark, scratch_dir):
    warehouse = os.path.join(scratch_dir, "wh")
    raw = _tax_raw(spark, "2024-04/tasutud_maksud_2024_i_kvartal.csv")
    good, bad = raw.where("county = '3'"), raw.where("county != '3'")
    for delivery, counts in ((raw, (1, 1)), (good, (1, 0)), (bad, (0, 1)), (raw, (1, 1))):
        assert ingest(spark, delivery, TAX, warehouse).count() == counts[0]
        assert (spark.table("staging.tax_data").count(), spark.table("staging.tax_data_rejects").count()) == counts
        assert spark.table("staging_tax_data").count() == counts[0]
