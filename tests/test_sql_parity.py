"""Every job that has a plain-SQL statement returns the same rows as DuckDB."""

from __future__ import annotations

import pytest

from acctlens.operators import sql_statement, sql_statement_names
from acctlens.plans import jobs, streams
from tests.compare import assert_same, duckdb_result
from tests.conftest import data_dir


@pytest.mark.parametrize("name", sql_statement_names())
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_matches_sql(spark, name, scale):
    root = data_dir(scale)
    job = getattr(jobs, name, None) or getattr(streams, name)
    got = job(spark, root).toPandas()
    want = duckdb_result(root, sql_statement(name))
    assert_same(got, want)
