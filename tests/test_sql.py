"""Jobs compared with their reference SQL, run by DuckDB over the same Parquet tables."""

from collections import Counter

import duckdb
import pytest

from reportflow import queries
from reportflow.operators.jobs import ROUTE_JOBS_SQL, SELECT_JOB_OUTPUTS_SQL
from reportflow.sources.events import LATEST_DELIVERY_PER_JOB_SQL

CASES = {
    "latest_delivery_per_job": LATEST_DELIVERY_PER_JOB_SQL,
    "route_jobs": ROUTE_JOBS_SQL,
    "select_job_outputs": SELECT_JOB_OUTPUTS_SQL,
}


def _norm(v):
    if hasattr(v, "timestamp"):
        return round(v.timestamp(), 6)
    return v


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_against_sql(spark, data_dir, name, scale):
    folder = f"{data_dir}/{scale}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("job_events", "importers"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    want = Counter(tuple(_norm(v) for v in r) for r in con.execute(CASES[name]).fetchall())
    got = Counter(tuple(_norm(v) for v in r) for r in getattr(queries, name)(spark, folder).collect())
    assert got == want
