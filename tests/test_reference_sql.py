"""Every job that has reference SQL gives the same rows as that SQL, run by
DuckDB over the same tables, on the smallest scale and on the odd tables
(NULLs, repeated rows and repeated keys)."""

from __future__ import annotations

import duckdb
import pytest

from priceseries.plans import jobs
from priceseries.plans.oracles import ORACLE_SQL
from priceseries.sources.tables import TABLE_NAMES

from compare import frame_difference

DATASETS = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def duck(data_root):
    connections = {}
    for name in DATASETS:
        con = duckdb.connect()
        for table in TABLE_NAMES:
            con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_root}/{name}/{table}.parquet')")
        connections[name] = con
    yield connections
    for con in connections.values():
        con.close()


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("job", sorted(ORACLE_SQL))
def test_job_matches_reference_sql(spark, data_root, duck, dataset, job):
    want = duck[dataset].execute(ORACLE_SQL[job]).df()
    got = getattr(jobs, job)(spark, f"{data_root}/{dataset}").toPandas()
    problem = frame_difference(got, want)
    assert problem is None, f"{job} on {dataset}: {problem}"
