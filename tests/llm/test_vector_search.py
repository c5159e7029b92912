"""Exact vector search against comparing all pairs."""

from __future__ import annotations

import math
import random

import pytest

from marketstar.llm.vector_search import SEARCH_SQL, search_vectors

SCHEMA = "label int, vec_id long, embedding array<float>"


def brute_force(rows, query_ids, k):
    whole = {}
    for n, (_, vec_id, v) in enumerate(rows):
        if vec_id is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            whole[n] = vec_id, [math.floor(256 * x) for x in v]
    found = []
    for q in query_ids:
        own = min((v for i, v in whole.values() if i == q), default=None)
        if own is not None:
            scored = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in whole.values() if i != q)
            found += [(q, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)]
    return sorted(found)


def found(spark, rows, query_ids, k, **options):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return sorted(tuple(r) for r in search_vectors(vectors, vectors.where(vectors.vec_id.isin(query_ids)), k, **options).collect())


@pytest.mark.parametrize("spread", [0.3, 20.0])
def test_equals_brute_force(spark, spread):
    random.seed(3)
    # Copies, ties, opposite vectors and short ones; the numbers are made up for the test.
    rows = [(1, i, [random.choice([-1, 1]) * round(random.random() * spread, 2) for _ in range(6)]) for i in range(300)]
    rows += [(1, 300 + i, rows[7][2]) for i in range(60)] + [(None, 400, [0.5]), (None, 401, [])]
    queries = [0, 7, 300, 333, 359, 400, 401]
    assert found(spark, rows, queries, 4) == brute_force(rows, queries, 4)
    assert found(spark, rows, queries, 4, block=2) == brute_force(rows, queries, 4)


def test_odd_rows(spark):
    rows = [(1, 1, [1.0, 2.0]), (1, 2, None), (1, 3, [1.0, None]), (1, 4, [math.nan, 0.0]), (1, 5, [math.inf, 0.0]), (1, None, [9.0, 9.0]), (1, 6, [1.0, 1.0]), (1, 6, [1.0, 1.0]), (1, 7, [0.0, -1.0])]
    queries = [1, 2, 3, 4, 5, 6]
    assert found(spark, rows, queries, 5) == brute_force(rows, queries, 5) == [
        (1, 1, 6, 196608), (1, 2, 6, 196608), (1, 3, 7, -131072), (6, 1, 1, 196608), (6, 2, 7, -65536)]


def test_empty_tables_and_too_large_components(spark):
    assert found(spark, [], [1], 5) == []
    assert found(spark, [(1, 1, [1.0])], [1, 2], 5) == []
    with pytest.raises(Exception, match="component"):
        found(spark, [(1, 1, [1e30]), (1, 2, [1.0])], [1], 5)


def test_given_vectors(spark, data_dir):
    duckdb = pytest.importorskip("duckdb")
    path = f"{data_dir}/sf0.1/embeddings.parquet"
    vectors = spark.read.parquet(path)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW embeddings AS FROM '{path}'")
    assert sorted(tuple(r) for r in search_vectors(vectors, vectors.where("vec_id % 50 = 0")).collect()) == sorted(con.execute(SEARCH_SQL).fetchall())
