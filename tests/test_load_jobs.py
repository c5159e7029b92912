"""The load job: failure modes, restart after interruption, and appends."""

from __future__ import annotations

import copy
import uuid
from concurrent.futures import ThreadPoolExecutor

import pytest

from marketstar.plans import jobs
from marketstar.plans import warehouse as WH
from marketstar.sources.extracts import Extracts
from marketstar.sources.schemas import LOAD_ORDER
from marketstar.sources.store import StaleCommit, WarehouseStore

from tests.micro import ROWS, write_extracts


def folder(scratch, rows=None, spark=None):
    path = scratch / f"extract-{uuid.uuid4().hex[:8]}"
    path.mkdir()
    return write_extracts(spark, path, rows)


def table_rows(ws: WarehouseStore, table: str):
    return sorted(tuple(r) for r in ws.read(table).collect())


def test_load_returns_row_counts_and_is_repeatable(spark, scratch):
    src = folder(scratch, spark=spark)
    store = str(scratch / f"store-{uuid.uuid4().hex[:8]}")
    counts = {r.table_name: r.row_count for r in WH.load_warehouse(spark, src, store).collect()}
    assert counts == {"dim_date": 1827, "dim_time": 86400, "dim_feedback": 3, "dim_seller": 2,
                      "dim_product": 2, "dim_order_payment": 6, "fact_orders": 10}
    ws = WarehouseStore(spark, store)
    first = {t: table_rows(ws, t) for t in LOAD_ORDER if not t.startswith("dim_time")}
    WH.load_warehouse(spark, src, store)
    assert {t: table_rows(ws, t) for t in first} == first


def test_bad_feedback_timestamp_fails_and_writes_nothing(spark, scratch):
    rows = copy.deepcopy(ROWS)
    # A made-up corrupted timestamp.
    rows["order_feedback"][0] = ("f1", "o1", 1, "2018-01-21 00:00:00", "N/A")
    src = folder(scratch, rows, spark)
    store = str(scratch / f"store-{uuid.uuid4().hex[:8]}")
    with pytest.raises(Exception, match="feedback_answer_date"):
        WH.load_warehouse(spark, src, store)
    assert WarehouseStore(spark, store).latest() is None


def test_over_long_text_fails(spark, scratch):
    rows = copy.deepcopy(ROWS)
    rows["shop_sellers"][1] = ("s2", 901, "H" * 51, "EAST")
    src = folder(scratch, rows, spark)
    store = str(scratch / f"store-{uuid.uuid4().hex[:8]}")
    with pytest.raises(Exception, match="longer than 50"):
        WH.load_warehouse(spark, src, store)
    assert WarehouseStore(spark, store).latest() is None


def test_unparseable_milestones_do_not_fail(spark, scratch):
    rows = copy.deepcopy(ROWS)
    o = list(rows["shop_orders"][1])
    o[6] = "0000-00-00 00:00:00"
    rows["shop_orders"][1] = tuple(o)
    src = folder(scratch, rows, spark)
    store = str(scratch / f"store-{uuid.uuid4().hex[:8]}")
    counts = {r.table_name: r.row_count for r in WH.load_warehouse(spark, src, store).collect()}
    assert counts["fact_orders"] == 10


def test_restart_after_interruption_ends_like_one_run(spark, scratch):
    src = folder(scratch, spark=spark)
    clean = str(scratch / f"store-{uuid.uuid4().hex[:8]}")
    WH.load_warehouse(spark, src, clean)

    # Simulate a run stopped after three tables: write them under the run's
    # journal exactly as the load does, plus an orphaned half-written folder.
    store = str(scratch / f"store-{uuid.uuid4().hex[:8]}")
    ws = WarehouseStore(spark, store)
    ex = Extracts(spark, src)
    run_id = WH.load_run_id(spark, ws, ex)
    dims = WH.build_dimensions(spark, ex)
    for t in ["dim_date", "dim_feedback", "dim_seller"]:
        path, n = ws.write_table(WH._conformed(dims[t], t), t)
        ws.record(run_id, t, path, n)
    dims["dim_product"].limit(1).write.parquet(f"{store}/tables/dim_product/{uuid.uuid4().hex}")
    assert ws.latest() is None

    WH.load_warehouse(spark, src, store)
    WH.load_warehouse(spark, src, store)
    ref = WarehouseStore(spark, clean)
    for t in LOAD_ORDER:
        assert table_rows(ws, t) == table_rows(ref, t), t
    assert ws.latest().tables["dim_seller"].paths == [ws.journal(run_id)["dim_seller"][0]]


def test_append_continues_keys_and_skips_present_rows(spark, scratch):
    early = {k: list(v) for k, v in ROWS.items()}
    early["shop_orders"] = [r for r in ROWS["shop_orders"] if r[0] != "o5"]
    early["order_lines"] = [r for r in ROWS["order_lines"] if r[0] != "o5"]
    early["order_feedback"] = [r for r in ROWS["order_feedback"] if r[1] != "o5"]
    early["shop_sellers"] = ROWS["shop_sellers"][:1]
    store = str(scratch / f"store-{uuid.uuid4().hex[:8]}")
    WH.load_warehouse(spark, folder(scratch, early, spark), store)
    ws = WarehouseStore(spark, store)
    before = {t: table_rows(ws, t) for t in LOAD_ORDER}

    later = folder(scratch, spark=spark)
    report = {r.table_name: tuple(r)[1:] for r in WH.append_load(spark, later, store).collect()}
    assert report["dim_seller"] == (1, 1, 2)
    assert report["dim_date"][1] == 0 and report["dim_time"][1] == 0
    after = {t: table_rows(ws, t) for t in LOAD_ORDER}
    for t in LOAD_ORDER:
        assert set(before[t]) <= set(after[t]), t
        assert len(after[t]) == report[t][2]
        keys = sorted(r[0] for r in after[t])
        assert keys == sorted(set(keys)), t
    seller_keys = {r[1]: r[0] for r in after["dim_seller"]}
    assert seller_keys == {"s1": 1, "s2": 2}
    # The later extract's feedback rows all equal existing rows, so none is added.
    assert report["dim_feedback"][1] == 0
    assert [r for r in after["dim_order_payment"] if r[1] == "o5"]

    again = {r.table_name: r.rows_added for r in WH.append_load(spark, later, store).collect()}
    assert all(v == 0 for v in again.values())


def test_create_star_schema_gives_typed_tables_with_calendar_and_clock(spark, scratch):
    from marketstar.sources.schemas import WAREHOUSE

    ws = WH.create_star_schema(spark, str(scratch / f"store-{uuid.uuid4().hex[:8]}"))
    generated = {"dim_date": 1827, "dim_time": 86400}
    for t in LOAD_ORDER:
        df = ws.read(t)
        assert df.count() == generated.get(t, 0)
        assert [(f.name, f.dataType) for f in df.schema] == [(f.name, f.dataType) for f in WAREHOUSE[t]]


def test_load_publishes_its_audits(spark, scratch):
    src = folder(scratch, spark=spark)
    store = str(scratch / f"store-{uuid.uuid4().hex[:8]}")
    WH.load_warehouse(spark, src, store)
    ws = WarehouseStore(spark, store)
    assert [tuple(r) for r in ws.read("audit_order_dim_duplicates").collect()] == [(9, 3, 6)]
    fact = ws.read("audit_fact_duplicates").first()
    assert fact.rows_after == 10 and fact.rows_before == fact.duplicates + fact.rows_after
    assert all(r.violations == 0 for r in ws.read("audit_primary_keys").collect())
    fk = {r.fk_column: (r.missing, r.orphans) for r in ws.read("audit_foreign_keys").collect()}
    assert fk["product_fk"] == (1, 0) and len(fk) == 18


def test_concurrent_loads_of_one_store_both_finish(spark, scratch):
    src = folder(scratch, spark=spark)
    store = str(scratch / f"store-{uuid.uuid4().hex[:8]}")
    with ThreadPoolExecutor(max_workers=2) as pool:
        results = list(pool.map(lambda _: WH.load_warehouse(spark, src, store).collect(), range(2)))
    assert results[0] == results[1]
    ws = WarehouseStore(spark, store)
    assert ws.read("fact_orders").count() == 10
    assert all(ws.read(t).count() > 0 for t in LOAD_ORDER)


def test_append_into_an_empty_star_schema_equals_a_load(spark, scratch):
    src = folder(scratch, spark=spark)
    empty = str(scratch / f"store-{uuid.uuid4().hex[:8]}")
    WH.create_star_schema(spark, empty)
    report = {r.table_name: (r.rows_before, r.rows_added) for r in WH.append_load(spark, src, empty).collect()}
    assert report["fact_orders"] == (0, 10) and report["dim_seller"] == (0, 2)
    loaded = str(scratch / f"store-{uuid.uuid4().hex[:8]}")
    WH.load_warehouse(spark, src, loaded)
    a, b = WarehouseStore(spark, empty), WarehouseStore(spark, loaded)
    for t in LOAD_ORDER:
        assert table_rows(a, t) == table_rows(b, t), t


def with_sellers(*ids: str) -> dict[str, list[tuple]]:
    return ROWS | {"shop_sellers": [(i, 900, "Port", "WEST") for i in ids]}


def test_reading_after_an_append_keeps_it_and_its_audits(spark, scratch):
    store = str(scratch / f"store-{uuid.uuid4().hex[:8]}")
    first = folder(scratch, with_sellers("s1"), spark)
    WH.load_warehouse(spark, first, store)
    WH.append_load(spark, folder(scratch, with_sellers("s1", "s2"), spark), store)
    ws = WarehouseStore(spark, store)
    appended = ws.latest()
    assert WH.ensure_warehouse(spark, first, store).dim_seller.count() == 2
    assert ws.latest() == appended
    assert {r.table_name for r in ws.read("audit_primary_keys").collect()} == set(LOAD_ORDER)
    assert all(r.violations == 0 for r in ws.read("audit_primary_keys").collect())


def test_reading_another_source_leaves_a_store_alone(spark, scratch):
    store = str(scratch / f"store-{uuid.uuid4().hex[:8]}")
    WH.load_warehouse(spark, folder(scratch, with_sellers("s1"), spark), store)
    newest = WarehouseStore(spark, store).latest()
    with pytest.raises(LookupError, match="was not loaded from"):
        WH.ensure_warehouse(spark, folder(scratch, with_sellers("s2"), spark), store)
    assert WarehouseStore(spark, store).latest() == newest


def test_dimensions_need_only_their_own_extracts(spark, scratch):
    loaded = WH.ensure_warehouse(spark, folder(scratch, spark=spark))
    # A made-up corrupted timestamp, which fails a whole load.
    damaged = ROWS | {"order_feedback": [*ROWS["order_feedback"][:2], ("f2", "o5", 5, "N/A", None)]}
    source = folder(scratch, damaged, spark)
    for table in ("dim_feedback", "dim_seller", "dim_product", "dim_order_payment"):
        built = getattr(jobs, table)(spark, source)
        assert built.schema.simpleString() == loaded.table(table).schema.simpleString()
        assert sorted(map(tuple, built.collect())) == sorted(map(tuple, loaded.table(table).collect())), table


def test_a_commit_on_a_stale_base_is_refused_and_concurrent_appends_both_stay(spark, scratch):
    store = str(scratch / f"store-{uuid.uuid4().hex[:8]}")
    WH.load_warehouse(spark, folder(scratch, with_sellers("s1"), spark), store)
    ws = WarehouseStore(spark, store)
    sources = [folder(scratch, with_sellers("s1", i), spark) for i in ("s2", "s3")]
    with ThreadPoolExecutor(max_workers=2) as pool:
        list(pool.map(lambda source: WH.append_load(spark, source, store).collect(), sources))
    assert sorted(r[:2] for r in table_rows(ws, "dim_seller"))[0] == (1, "s1")
    assert sorted(r[1] for r in table_rows(ws, "dim_seller")) == ["s1", "s2", "s3"]
    assert len({r[0] for r in table_rows(ws, "dim_seller")}) == 3
    newest = ws.latest()
    with pytest.raises(StaleCommit):
        ws.commit("late", "late", "append", newest.tables, base=newest.seq - 1)
    assert ws.latest() == newest
