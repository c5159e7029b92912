"""Building, loading, appending and reading the star-schema warehouse.

``load_warehouse`` is the whole load: extract the seven sources with their
declared schemas, build the six dimensions and the fact, audit them and
publish the seven tables.  Every table is built (and, where it carries a
surrogate key, materialised) before anything is written, so a bad feedback
timestamp or over-long text fails the job with the warehouse untouched.

Loads are restartable: a run is identified by its inputs, each table it has
completely written is noted in its journal, and a restarted run reuses those
tables and writes only the rest before publishing one commit.  Surrogate keys
are deterministic, so the published tables equal those of one uninterrupted
run.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketstar.plans import dimensions as dims
from marketstar.operators.keys import surrogate_keys
from marketstar.plans.fact import fact_orders, fact_rows, fill_fact
from marketstar.session import default_store
from marketstar.sources.extracts import Extracts
from marketstar.sources.schemas import FACT_COLUMNS, LOAD_ORDER, MAX_TEXT_LENGTH, PRIMARY_KEYS, WAREHOUSE
from marketstar.sources.store import StaleCommit, TableEntry, WarehouseStore, fingerprint_files

MODES = ("overwrite", "append")
#: Part of every run's id.  Raise it when the tables' content changes for the same
#: extracts, so that tables of an older build are not taken for finished.
BUILD = 2
#: Column of a table being built: rows before repeats are removed that a row stands for.
COPIES = "__copies"
KEYED_TABLES = ["dim_feedback", "dim_seller", "dim_product", "dim_order_payment", "fact_orders"]


def guard_text_length(df: DataFrame, limit: int = MAX_TEXT_LENGTH) -> DataFrame:
    """Fail the job on text longer than ``limit`` characters in any string
    column (warehouse text columns are declared ``varchar(50)``)."""
    out: list[Column] = []
    for f in df.schema:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            message = F.concat(F.lit(f"text longer than {limit} characters in column {f.name}: '"), c, F.lit("'"))
            c = F.when(F.length(c) > limit, F.raise_error(message)).otherwise(c).alias(f.name)
        out.append(c)
    return df.select(*out)


@dataclass
class Warehouse:
    """The seven warehouse tables."""

    dim_date: DataFrame
    dim_time: DataFrame
    dim_feedback: DataFrame
    dim_seller: DataFrame
    dim_product: DataFrame
    dim_order_payment: DataFrame
    fact_orders: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    @classmethod
    def from_store(cls, store: WarehouseStore, commit=None) -> "Warehouse":
        commit = commit or store.latest()
        if commit is None:
            raise LookupError(f"no warehouse has been loaded at {store.root}")
        return cls(**{name: store.read(name, commit) for name in LOAD_ORDER})


def _dimension_builders(spark: SparkSession, ex: Extracts) -> dict:
    return {
        "dim_date": lambda: dims.dim_date(spark),
        "dim_time": lambda: dims.dim_time(spark),
        "dim_feedback": lambda: dims.dim_feedback(guard_text_length(ex.feedback)),
        "dim_seller": lambda: dims.dim_seller(guard_text_length(ex.sellers)),
        "dim_product": lambda: dims.dim_product(guard_text_length(ex.products)),
        "dim_order_payment": lambda: dims.dim_order_payment(
            guard_text_length(ex.orders.select("order_id", "order_status", "user_name")),
            guard_text_length(ex.users),
            guard_text_length(ex.payments), copies=COPIES,
        ),
    }


def _in_parallel(tasks: dict) -> dict:
    """Run independent Spark jobs from several threads so that small stages of
    different tables share the cluster instead of queueing behind each other."""
    if not tasks:
        return {}
    with ThreadPoolExecutor(max_workers=min(len(tasks), 6)) as pool:
        futures = {name: pool.submit(task) for name, task in tasks.items()}
        return {name: f.result() for name, f in futures.items()}


def build_dimensions(spark: SparkSession, ex: Extracts, only: list[str] | None = None) -> dict[str, DataFrame]:
    """The six dimensions of a fresh load (keys from 1), built concurrently;
    keyed dimensions are materialised by their surrogate-key step."""
    builders = _dimension_builders(spark, ex)
    return _in_parallel({t: b for t, b in builders.items() if only is None or t in only})


def build_dimension(spark: SparkSession, ex: Extracts, table: str) -> DataFrame:
    """One dimension of a fresh load; only its own extracts are read."""
    return _conformed(_dimension_builders(spark, ex)[table](), table)


def build_warehouse(spark: SparkSession, ex: Extracts, pairing: str = "item") -> Warehouse:
    """Build every table of a fresh load without writing anything."""
    d = build_dimensions(spark, ex)
    d["dim_order_payment"] = d["dim_order_payment"].drop(COPIES)
    fact = fact_orders(ex.orders, ex.lines, ex.feedback, d["dim_feedback"], d["dim_seller"],
                       d["dim_product"], d["dim_order_payment"], pairing)
    return Warehouse(fact_orders=fact, **d)


def create_star_schema(spark: SparkSession, store: str) -> WarehouseStore:
    """Publish the seven warehouse tables as the store's first commit: the
    generated calendar and clock filled, the other five typed and empty (a
    store that already has a commit is left as it is)."""
    ws = WarehouseStore(spark, store)
    if ws.latest() is None:
        generated = {"dim_date": dims.dim_date(spark), "dim_time": dims.dim_time(spark)}
        entries = {}
        for t in LOAD_ORDER:
            df = generated.get(t, spark.createDataFrame([], WAREHOUSE[t]))
            path, n = ws.write_table(_conformed(df, t), t)
            entries[t] = TableEntry([path], n, n, n if t in PRIMARY_KEYS and t not in generated else 0)
        run_id = _run_id("create", ws.root)
        ws.commit(run_id, run_id, "create", entries, base=0)
    return ws


def _run_id(*parts: object) -> str:
    return hashlib.sha256("|".join(map(str, parts)).encode()).hexdigest()[:32]


def _source_fingerprint(spark: SparkSession, ex: Extracts) -> str:
    return fingerprint_files(spark, ex.input_files()) + ex.selection


def load_run_id(spark: SparkSession, ws: WarehouseStore, ex: Extracts, pairing: str = "item") -> str:
    """What identifies the load of these input files by this build."""
    return _run_id("overwrite", BUILD, _source_fingerprint(spark, ex), pairing, ws.root)


def _conformed(df: DataFrame, table: str) -> DataFrame:
    schema = WAREHOUSE[table]
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema])


def load_warehouse(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    mode: str = "overwrite",
    fmt: str = "parquet",
    pairing: str = "item",
) -> DataFrame:
    """Load the seven extracts under ``source`` into the warehouse at ``store``.

    ``mode="overwrite"`` (default) replaces the warehouse; ``mode="append"``
    adds a later extract (see :func:`append_load`).  Returns one row per
    written table: ``table_name``, ``row_count``.  Restarting an interrupted
    run with the same arguments finishes it exactly once.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    if mode == "append":
        report = append_load(spark, source, store, fmt=fmt, pairing=pairing)
        return report.select("table_name", F.col("rows_after").alias("row_count"))
    ws = WarehouseStore(spark, store or default_store(spark))
    done = _load(spark, ws, Extracts(spark, source, fmt), pairing)
    rows = [(t, done.tables[t].row_count) for t in LOAD_ORDER]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def _load(spark: SparkSession, ws: WarehouseStore, ex: Extracts, pairing: str = "item"):
    """Run (or finish, or re-publish) the overwrite load of ``ex``; returns its commit."""
    run_id = load_run_id(spark, ws, ex, pairing)
    newest = ws.latest()
    if newest and newest.run_id == run_id:
        return newest
    done = ws.find_run(run_id)
    if done:
        # The same load finished before but later commits replaced it: its
        # table versions are immutable, so publishing them again suffices.
        return ws.commit(run_id, run_id, "overwrite", done.tables)
    return _write_run(spark, ws, ex, run_id, pairing)


def _write_run(spark, ws: WarehouseStore, ex: Extracts, run_id: str, pairing: str):
    written, before = ws.journal(run_id), {}
    if any(t not in written for t in LOAD_ORDER):
        # Dimensions already written by an interrupted attempt are read back, so
        # the fact looks keys up in exactly the rows that will be published.
        missing = [t for t in LOAD_ORDER[:-1] if t not in written]
        built = build_dimensions(spark, ex, missing)
        tables = {
            t: spark.read.parquet(written[t][0]) if t in written else built[t]
            for t in LOAD_ORDER[:-1]
        }
        if "fact_orders" not in written:
            tables["fact_orders"] = fact_orders(
                ex.orders, ex.lines, ex.feedback, tables["dim_feedback"], tables["dim_seller"],
                tables["dim_product"], tables["dim_order_payment"], pairing, copies=COPIES if pairing == "item" else None)
        before = {t: df.agg(F.coalesce(F.sum(COPIES), F.lit(0)).cast("long").alias("rows_before"))
                  for t, df in tables.items() if COPIES in df.columns}

        def write(t: str):
            path, n = ws.write_table(_conformed(tables[t], t), t)
            ws.record(run_id, t, path, n)
            return path, n

        # Every table is built before the first write starts.  Dimensions are
        # written concurrently, and the fact only once all of them are written.
        written.update(_in_parallel({t: (lambda t=t: write(t)) for t in LOAD_ORDER[:-1] if t not in written}))
        if "fact_orders" not in written:
            written["fact_orders"] = write("fact_orders")
    if any(t not in written for t in AUDIT_TABLES):
        # The load's audits run on the tables as written and are published
        # with them, in the same commit.
        loaded = Warehouse(**{t: spark.read.parquet(written[t][0]) for t in LOAD_ORDER})
        audits = load_audits(ex, loaded, {t: n for t, (_, n) in written.items()}, before)

        def write_audit(t: str):
            path, n = ws.write_table(audits[t], t)
            ws.record(run_id, t, path, n)
            return path, n

        written.update(_in_parallel({t: (lambda t=t: write_audit(t)) for t in AUDIT_TABLES if t not in written}))
    entries = {
        t: TableEntry([written[t][0]], written[t][1], written[t][1], written[t][1] if t in PRIMARY_KEYS else 0)
        for t in LOAD_ORDER + AUDIT_TABLES
    }
    return ws.commit(run_id, run_id, "overwrite", entries)


AUDIT_TABLES = ["audit_order_dim_duplicates", "audit_fact_duplicates", "audit_primary_keys", "audit_foreign_keys"]


def load_audits(
    ex: Extracts, w: Warehouse, rows: dict[str, int] | None = None, before: dict[str, DataFrame] | None = None
) -> dict[str, DataFrame]:
    """The audits every load publishes with the warehouse: repeats removed from
    the order dimension and the fact, and the primary and foreign key rules.
    ``rows`` holds row counts of the written tables, when known, and ``before``
    those before repeats were removed; they are counted again for tables that an
    interrupted run has written."""
    # Imported here because the audits module builds on this module's Warehouse.
    from marketstar.plans import audits

    rows, before = rows or {}, before or {}
    return {
        "audit_order_dim_duplicates": audits.order_dim_duplicate_audit(
            ex, rows.get("dim_order_payment"), before.get("dim_order_payment")),
        "audit_fact_duplicates": audits.fact_duplicate_audit(
            ex, w, "item", rows.get("fact_orders"), before.get("fact_orders")),
        "audit_primary_keys": audits.primary_key_check(w),
        "audit_foreign_keys": audits.foreign_key_check(w),
    }


def _new_rows(built: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Built rows with no equal row (NULL equal to NULL) among the existing
    rows, comparing every column but the surrogate key."""
    cols = [c for c in built.columns if c != key]
    # A column that is never NULL is compared plainly, which takes half the sort keys.
    cond = [built[c].eqNullSafe(existing[c]) if built.schema[c].nullable else built[c] == existing[c] for c in cols]
    return built.join(existing.select(*cols), cond, "left_anti")


def _max_key(df: DataFrame, key: str) -> int:
    return int(df.agg(F.coalesce(F.max(key), F.lit(0))).first()[0])


def append_load(
    spark: SparkSession,
    source: str,
    store: str | None = None,
    fmt: str = "parquet",
    pairing: str = "item",
) -> DataFrame:
    """Add a later extract to an existing warehouse.

    Each dimension is built from the later extract; rows equal to an existing
    row in every column but the key are skipped and the rest get keys
    continuing from the table's maximum.  The fact is built with keys looked
    up in the merged dimensions, and rows equal to an existing fact row apart
    from ``factid`` are skipped.  ``dim_date`` and ``dim_time`` stay as they
    are.  Returns ``table_name, rows_before, rows_added, rows_after``.
    Appending the same extract twice adds nothing the second time.

    The audits are renewed: the key checks cover the merged tables, and the two
    duplicate audits compare the rows that the later extract gives with those
    added.  If another writer publishes meanwhile, the append starts again from
    what it has published.
    """
    ws = WarehouseStore(spark, store or default_store(spark))
    while True:
        try:
            return _append(spark, ws, Extracts(spark, source, fmt), source, fmt, pairing)
        except StaleCommit:
            continue


def _append(spark: SparkSession, ws: WarehouseStore, ex: Extracts, source: str, fmt: str, pairing: str) -> DataFrame:
    fingerprint = _source_fingerprint(spark, ex)
    base = ws.latest()
    if base is None:
        load_warehouse(spark, source, ws.root, "overwrite", fmt, pairing)
        loaded = ws.latest()
        rows = [(t, 0, loaded.tables[t].row_count, loaded.tables[t].row_count) for t in LOAD_ORDER]
        return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_added bigint, rows_after bigint")

    run_id = _run_id("append", BUILD, fingerprint, pairing, base.seq, ws.root)
    done = ws.find_run(run_id)
    if done is None:
        written = ws.journal(run_id)
        existing = {t: ws.read(t, base) for t in LOAD_ORDER}
        merged = dict(existing)
        builders = {
            "dim_feedback": lambda: guard_text_length(ex.feedback).select("feedback_id", "feedback_score"),
            "dim_seller": lambda: guard_text_length(ex.sellers),
            "dim_product": lambda: guard_text_length(ex.products),
            "dim_order_payment": lambda: dims.order_payment_rows(
                guard_text_length(ex.orders.select("order_id", "order_status", "user_name")),
                guard_text_length(ex.users), guard_text_length(ex.payments),
            ).withColumn("payment_value", F.col("payment_value").try_cast("int")),
        }
        # Key maxima: recorded in the commit, or read from the key column of
        # stores written before maxima were recorded.
        maxima = {t: base.tables[t].max_key or _max_key(existing[t], PRIMARY_KEYS[t]) for t in KEYED_TABLES}

        def add(t: str):
            key = PRIMARY_KEYS[t]
            fresh = _new_rows(builders[t](), existing[t], key)
            keyed = surrogate_keys(fresh, key, maxima[t] + 1)
            path, n = ws.write_table(_conformed(keyed, t), t)
            ws.record(run_id, t, path, n)
            return path, n

        written.update(_in_parallel({t: (lambda t=t: add(t)) for t in builders if t not in written}))
        for t in builders:
            merged[t] = existing[t].unionByName(spark.read.parquet(written[t][0]))
        if "fact_orders" not in written:
            rows = fact_rows(ex.orders, ex.lines, ex.feedback, merged["dim_feedback"], merged["dim_seller"],
                             merged["dim_product"], merged["dim_order_payment"], pairing)
            unkeyed = fill_fact(rows)
            fresh = _new_rows(unkeyed, existing["fact_orders"], "factid")
            last_order = maxima["dim_order_payment"] + written["dim_order_payment"][1]
            keyed = surrogate_keys(fresh, "factid", maxima["fact_orders"] + 1, FACT_COLUMNS, last_order)
            path, n = ws.write_table(_conformed(keyed, "fact_orders"), "fact_orders")
            ws.record(run_id, "fact_orders", path, n)
            written["fact_orders"] = (path, n)
        entries = {}
        for t in LOAD_ORDER:
            prev = base.tables[t]
            if t in written:
                entries[t] = TableEntry(prev.paths + [written[t][0]], prev.row_count + written[t][1], written[t][1],
                                        maxima[t] + written[t][1])
            else:
                entries[t] = TableEntry(prev.paths, prev.row_count, 0, prev.max_key)
        merged = Warehouse(**{t: spark.read.parquet(*entries[t].paths) for t in LOAD_ORDER})
        audits = load_audits(ex, merged, {t: entries[t].rows_added for t in LOAD_ORDER})
        for t, (path, n) in _in_parallel({t: (lambda t=t: ws.write_table(audits[t], t)) for t in audits}).items():
            entries[t] = TableEntry([path], n, n)
        done = ws.commit(run_id, base.origin, "append", entries, base=base.seq)
    rows = [
        (t, done.tables[t].row_count - done.tables[t].rows_added, done.tables[t].rows_added, done.tables[t].row_count)
        for t in LOAD_ORDER
    ]
    return spark.createDataFrame(rows, "table_name string, rows_before bigint, rows_added bigint, rows_after bigint")


def ensure_warehouse(spark: SparkSession, source: str, store: str | None = None, fmt: str = "parquet") -> Warehouse:
    """The warehouse loaded from ``source``, with what has been appended to it since.

    Input files are only loaded if they never were; a finished load is read as it
    is, and nothing is published.  A ``store`` that holds a warehouse of other
    files is left alone: reading raises :class:`LookupError`.  Without ``store``,
    each source folder has one of its own, which follows its files."""
    ws = WarehouseStore(spark, store or _store_for(spark, source))
    ex = Extracts(spark, source, fmt)
    run_id, newest = load_run_id(spark, ws, ex), ws.latest()
    if newest and newest.origin == run_id:
        return Warehouse.from_store(ws, newest)
    finished = ws.find_run(run_id)
    if store and newest and not finished:
        raise LookupError(f"the warehouse at {ws.root} was not loaded from {source}; load_warehouse or append_load would change it")
    return Warehouse.from_store(ws, finished or _write_run(spark, ws, ex, run_id, "item"))


def _store_for(spark: SparkSession, source: str) -> str:
    # One store per source folder, so reports over different extracts never
    # share (and never overwrite) each other's warehouse.
    tag = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{default_store(spark)}/by-source/{tag}"
