"""Every query with a reference statement returns the statement's rows (DuckDB over the same tables)."""

from __future__ import annotations

import os

import duckdb
import pytest

from cubereport.plans import jobs, oracle
from frames import diff, duckdb_rows, spark_rows

TABLES = ("output_ag", "output_ag_uni", "output_ag_legacy", "output_ag_batches", "published_report")
STATEMENTS = oracle.statements()


def _duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def con(folder):
    c = _duck(folder)
    yield c
    c.close()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_statement(spark, folder, con, name):
    got = spark_rows(getattr(jobs, name)(spark, folder))
    want = duckdb_rows(con, STATEMENTS[name])
    problem = diff(got, want)
    assert problem is None, f"{name}: {problem}"


def test_every_statement_names_a_job():
    assert all(hasattr(jobs, name) for name in STATEMENTS)
