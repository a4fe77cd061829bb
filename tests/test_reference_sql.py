"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import duckdb
import pytest

from compare import diff, rows_of_duckdb, rows_of_spark
from conftest import data_dir
from tidemark.operators.reference_sql import available, reference_sql
from tidemark.plans import jobs

TABLES = ["commit_log", "refs", "repo_registry", "stored_snapshots", "stored_branches", "stored_releases", "repo_changes", "ref_updates"]


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, folder, name):
    con = _duck(folder)
    rel = con.execute(reference_sql(name))
    cols = [d[0] for d in rel.description]
    expected = rows_of_duckdb(rel.fetchall(), cols, cols)
    got = rows_of_spark(getattr(jobs, name)(spark, folder), cols)
    only_spark, only_duck = diff(got, expected)
    assert not only_spark and not only_duck, (only_spark, only_duck)
