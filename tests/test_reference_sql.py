"""Every report with reference SQL returns the same rows as that SQL run by
DuckDB over the same extracts (order-insensitive, floats to 6 places)."""

from __future__ import annotations

import math

import pytest

from marketstar.plans import jobs
from marketstar.plans.reference_sql import reference_sql
from marketstar.sources.extracts import EARLIER_TABLES
from marketstar.sources.schemas import EXTRACTS

duckdb = pytest.importorskip("duckdb")

SQL = reference_sql()
DATASETS = ["sf0.01", "odd"]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "isoformat"):
        return str(v)[:19]
    return v


def _rows(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


@pytest.fixture(scope="module", params=DATASETS)
def dataset(request, data_dir):
    folder = data_dir / request.param
    if not folder.exists():
        folder = data_dir.parent / request.param
    if not folder.exists():
        pytest.skip(f"{request.param} extracts not found")
    con = duckdb.connect()
    for t in [*EXTRACTS, *EARLIER_TABLES.values(), "carrier_deliveries"]:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return str(folder), con


@pytest.mark.parametrize("name", sorted(SQL))
def test_matches_reference_sql(spark, dataset, name):
    folder, con = dataset
    expected = _rows(con.sql(SQL[name]).fetchall())
    df = getattr(jobs, name)(spark, folder)
    got = _rows(tuple(r) for r in df.collect())
    assert got == expected
