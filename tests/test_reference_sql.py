"""The jobs that plain SQL can state, compared with DuckDB over the same tables."""

import math
import os
from collections import Counter

import duckdb
import pytest

from matchbook.plans import jobs
from matchbook.plans.reference_sql import BY_JOB


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    return value


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.mark.parametrize("name", sorted(BY_JOB))
def test_job_equals_reference_sql(spark, folder, name):
    con = duckdb.connect()
    for table in ("establishments_raw", "company_master"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    want = Counter(tuple(_norm(v) for v in row) for row in con.execute(BY_JOB[name]).fetchall())
    got = Counter(tuple(_norm(v) for v in row) for row in getattr(jobs, name)(spark, folder).collect())
    assert got == want
