"""The filter audit against counting document by document."""

from __future__ import annotations

from itertools import permutations

import pytest

from marketstar.llm.filter_audit import AUDIT_SQL, audit_filters, audit_orders

DOCS = "doc_id long, text string, lang string, quality int"
LABELS = "doc_id long, quality int, toxic int"


def test_every_order_of_two_filters(spark):
    cells = spark.createDataFrame([("en", 0, 5, 1, 0), ("en", 1, 3, 1, 2), ("en", 3, 4, 0, 1), ("de", 2, 7, 7, 0)], "part string, failed int, n long, good long, toxic long")
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_orders(cells, "XY").collect()}
    # kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley
    assert found == {
        ("en", "XY", 1): (5, 7, 0, 3, 1, 3, 10), ("en", "XY", 2): (5, 0, 4, 0, 0, 0, 4),
        ("en", "YX", 1): (8, 4, 0, 0, 0, 1, 4), ("en", "YX", 2): (5, 3, 4, 3, 1, 2, 10),
        ("de", "XY", 1): (7, 0, 0, 0, 0, 0, 0), ("de", "XY", 2): (0, 7, 0, 7, 7, 0, 14),
        ("de", "YX", 1): (0, 7, 0, 7, 7, 0, 14), ("de", "YX", 2): (0, 0, 0, 0, 0, 0, 0),
    }


def test_odd_rows(spark):
    long_text = " ".join(f"w{k}" for k in range(300))
    docs = spark.createDataFrame([
        (5, long_text, "en", 1), (9, long_text, None, 1), (7, long_text, "en", 1), (None, long_text, "en", 1),
        (1, None, "en", 1), (2, "", "", 1), (3, "a " * 100_000 + "|", "de", 1), (3, "a " * 100_000 + "|", "de", 1),
    ], DOCS)
    labels = spark.createDataFrame([(7, 1, 0), (7, None, 1), (3, 0, None), (None, 1, 1)], LABELS)
    rows = audit_filters(docs, labels).collect()
    assert len(rows) == 3 * 120 * 5
    first = {(r.part, r.filter_order[0]): r for r in rows if r.step == 1}
    removed = {key: r.removed for key, r in first.items() if r.removed}
    # Empty texts are short and copies of each other; one of the repeated rows is no copy.
    assert removed == {("en", "A"): 1, ("", "A"): 1, ("", "E"): 2, ("en", "E"): 2, ("de", "B"): 2, ("de", "D"): 2, ("de", "E"): 1}
    assert (first["en", "E"].good_lost, first["en", "E"].toxic_lost) == (1, 1)
    assert {r.filter_order for r in rows} == {"".join(p) for p in permutations("ABCDE")}


def test_empty_tables(spark):
    assert audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_documents(spark, data_dir, folder):
    duckdb = pytest.importorskip("duckdb")
    source = data_dir / folder
    if not source.exists():
        pytest.skip(f"no folder {folder}")
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS FROM '{source}/{name}.parquet'")
    found = audit_filters(*(spark.read.parquet(f"{source}/{name}.parquet") for name in ("documents", "labels")))
    expected = con.execute(AUDIT_SQL)
    assert found.columns == [c[0] for c in expected.description]
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected.fetchall())
