"""Each query with reference SQL returns exactly what the SQL states."""

import os

import pytest

from auditlake import jobs
from auditlake.plans.reference_sql import names, reference_sql
from tests.compare import assert_same, duck_views
from tests.conftest import data_root

DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", names())
def test_matches_reference_sql(spark, name, dataset):
    tables = os.path.join(data_root(), dataset)
    if not os.path.isdir(tables):
        tables = os.path.join(os.path.dirname(data_root().rstrip("/")), dataset)
    if not os.path.isdir(tables):
        pytest.skip(f"no {dataset} tables")
    con = duck_views(tables)
    want = con.sql(reference_sql(name))
    got = getattr(jobs, name)(spark, tables)
    assert_same(got, want)
