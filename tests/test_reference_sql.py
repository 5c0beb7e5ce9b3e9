"""Every query with reference SQL returns the same rows as the SQL run by
DuckDB over the same tables, on the small scale and on the odd tables."""

from __future__ import annotations

import pytest

from riffhouse.plans import jobs, refresh
from riffhouse.streaming import landing, live
from riffhouse.plans.reference_sql import reference_sql
from tests.compare import duckdb_rows, same_rows, spark_rows
from tests.conftest import data_dir

SQL = reference_sql()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    cols, expected = duckdb_rows(path, SQL[name])
    job = next(getattr(m, name) for m in (jobs, refresh, landing, live) if hasattr(m, name))
    got_cols, got = spark_rows(job(spark, path))
    assert got_cols == cols
    ok, detail = same_rows(got, expected)
    assert ok, detail
