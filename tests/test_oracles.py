"""Each job that has a DuckDB statement returns exactly what the statement returns."""

from __future__ import annotations

import pytest

from matchlens.oracle import ORACLE_SQL
from matchlens.plans import jobs
from oracle_compare import compare_with_sql, duckdb_over

FOLDERS = ["sf0.001", "odd"]


@pytest.fixture(scope="module")
def connections(data_dir):
    cons = {f: duckdb_over(str(data_dir / f)) for f in FOLDERS if (data_dir / f).exists()}
    yield cons
    for con in cons.values():
        con.close()


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_job_matches_statement(spark, data_dir, connections, folder, name):
    if folder not in connections:
        pytest.skip(f"no {folder} tables")
    job = getattr(jobs, f"run_{name}")
    problems = compare_with_sql(job(spark, str(data_dir / folder)), connections[folder], ORACLE_SQL[name])
    assert not problems, "\n".join(problems)
