"""Properties of the typing rules, checked on generated text against a plain
Python statement of the same rules."""

import datetime
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from auditlake.functions.parsing import parse_iso_date, parse_whole_number

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?")
LIMITS = {"int": 2**31, "bigint": 2**63}


def expected_number(text, dtype):
    """(value, ok) by the stated rule: spaces around ignored, blank is NULL,
    sign, digits and optional fraction, truncated toward zero, in range."""
    if text is None or text.strip(" ") == "":
        return None, True
    t = text.strip(" ")
    if not NUMBER.fullmatch(t):
        return None, False
    whole = int(t.split(".")[0])
    if not -LIMITS[dtype] <= whole < LIMITS[dtype]:
        return None, False
    return whole, True


def expected_date(text):
    if text is None:
        return None, True
    if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None, False
    try:
        return datetime.date.fromisoformat(text), True
    except ValueError:
        return None, False


numeric_text = st.one_of(
    st.none(),
    st.text(alphabet="0123456789+-. x,", max_size=14),
    st.integers(min_value=-(2**70), max_value=2**70).map(str),
    st.builds(lambda a, b, pad: f"{pad}{a}.{b}{pad}", st.integers(-10**12, 10**12), st.integers(0, 999), st.sampled_from(["", " ", "  "])),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(numeric_text, min_size=1, max_size=150), st.sampled_from(["int", "bigint"]))
def test_whole_number_rule(spark, texts, dtype):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    value, ok = parse_whole_number(F.col("t"), dtype)
    got = [(r.v, r.ok) for r in df.select(value.alias("v"), ok.alias("ok")).collect()]
    assert got == [expected_number(t, dtype) for t in texts]


date_text = st.one_of(
    st.none(),
    st.dates(min_value=datetime.date(1000, 1, 1), max_value=datetime.date(9999, 12, 31)).map(lambda d: d.isoformat()),
    st.builds(lambda y, m, d: f"{y:04d}-{m:02d}-{d:02d}", st.integers(1000, 9999), st.integers(0, 13), st.integers(0, 32)),
    st.text(alphabet="0123456789-. ", max_size=12),
)


@settings(max_examples=8, deadline=None)
@given(st.lists(date_text, min_size=1, max_size=150))
def test_iso_date_rule(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    value, ok = parse_iso_date(F.col("t"))
    got = [(r.v, r.ok) for r in df.select(value.alias("v"), ok.alias("ok")).collect()]
    assert got == [expected_date(t) for t in texts]


def test_audit_counts_sum_to_accepted_rows(spark):
    import os

    from auditlake import jobs
    from auditlake.plans.context import Filings
    from tests.conftest import data_root

    tables = os.path.join(data_root(), "sf0.01")
    total = jobs.audit_counts(spark, tables).agg(F.sum("count")).first()[0]
    assert total == Filings(spark, tables).general.count()
