"""Jobs whose result plain SQL can state, compared with DuckDB on whole tables."""

from __future__ import annotations

import pytest

from paybatch.plans import jobs
from paybatch.plans.oracles import ORACLE_SQL
from tests.helpers import duckdb_rows, spark_rows


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("which", ["small_dir", "mid_dir"])
def test_matches_sql(spark, request, name, which):
    tables_dir = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, tables_dir)
    got = spark_rows(df)
    want = duckdb_rows(tables_dir, ORACLE_SQL[name], df.columns)
    assert got == want, f"{name}: only in Spark {list((got - want).items())[:3]}, " \
                        f"only in SQL {list((want - got).items())[:3]}"
