"""The order fact kept current while the seven extracts arrive as streams.

One Structured Streaming query reads the seven extracts as file streams and
unions them (each table's rows travel in their own struct column).  Every
micro-batch, inside ``foreachBatch``:

1. appends its rows to staged copies of the seven extracts;
2. finds the orders it affects: orders named by new order, line, payment or
   feedback rows, orders of accounts with new address rows, orders with lines
   of new product or seller rows, and orders sharing a feedback id with a new
   feedback row (that id now owns one more key);
3. gives new feedback, seller and product rows keys after the current maxima
   (those dimensions keep every source row);
4. rebuilds the order-dimension rows and the fact rows of exactly those
   orders with the batch build (``order_payment_rows``, ``fact_rows``), so
   provisional rows written before a late row arrived are replaced;
5. publishes all of it as one commit named after the batch id.

Order-dimension and fact rows carry their order id and the number of the commit
that published them, and readers take each order's rows from its latest commit,
whichever stream wrote it.  ``StreamingFact.compact`` drops the rows that this
leaves behind; it is a call of its own, so no batch pays for it.  A batch that
is replayed after a failure finds its commit and does nothing, and a batch
that failed half way left no commit, so restarts neither lose nor double
rows.  Keys are unique but depend on arrival order; the rows they point at
are the rows a batch load would point at.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketstar.functions import parse_timestamp_lenient, parse_timestamp_strict, truncate_to_int
from marketstar.operators.keys import surrogate_keys
from marketstar.plans.dimensions import order_payment_rows
from marketstar.plans.fact import fact_rows, fill_fact
from marketstar.session import default_store
from marketstar.sources.schemas import EXTRACTS, FACT_COLUMNS, FEEDBACK_TIMESTAMPS, ORDER_MILESTONES, WAREHOUSE
from marketstar.sources.store import StaleCommit, TableEntry, WarehouseStore
from marketstar.streaming.reports import extract_stream

VERSIONED = ("dim_order_payment", "fact_orders")
KEYS = {"dim_feedback": "feedback_sk", "dim_seller": "seller_id_sk", "dim_product": "product_id_sk",
        "dim_order_payment": "order_id_sk", "fact_orders": "factid"}
STATE_TABLES = [f"raw_{t}" for t in EXTRACTS] + list(KEYS)


def extract_streams(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The seven extract streams as one stream: ``table`` plus one struct
    column per extract, set only on that extract's rows."""
    parts = []
    for name, schema in EXTRACTS.items():
        stream = extract_stream(spark, source, name, max_files_per_trigger)
        cols = [F.lit(name).alias("table")]
        for other, other_schema in EXTRACTS.items():
            if other == name:
                cols.append(F.struct(*[F.col(f.name) for f in schema]).alias(other))
            else:
                cols.append(F.lit(None).cast(other_schema).alias(other))
        parts.append(stream.select(*cols))
    return reduce(DataFrame.unionByName, parts)


class StreamingFact:
    """State of an incrementally maintained fact in one store."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.ws = spark, WarehouseStore(spark, root)

    # -- reading the state -----------------------------------------------------
    def _table(self, commit, name: str) -> DataFrame | None:
        if commit is None or not commit.tables.get(name) or not commit.tables[name].paths:
            return None
        return self.spark.read.parquet(*commit.tables[name].paths)

    def _current(self, commit, name: str) -> DataFrame | None:
        df = self._table(commit, name)
        # A table in one folder was written by one commit, so all its rows are current.
        if df is None or name not in VERSIONED or len(commit.tables[name].paths) == 1:
            return df
        latest = df.groupBy("order_id").agg(F.max("batch").alias("batch"))
        return df.join(latest, ["order_id", "batch"], "left_semi")

    def fact(self) -> DataFrame:
        """The maintained fact: each order's rows from its latest commit."""
        current = self._current(self.ws.latest(), "fact_orders")
        if current is None:
            return self.spark.createDataFrame([], WAREHOUSE["fact_orders"])
        return current.select(*WAREHOUSE["fact_orders"].fieldNames())

    def dimension(self, name: str) -> DataFrame:
        """A maintained dimension, current rows only."""
        current = self._current(self.ws.latest(), name)
        if current is None:
            return self.spark.createDataFrame([], WAREHOUSE[name])
        return current.select(*WAREHOUSE[name].fieldNames())

    # -- one micro-batch -------------------------------------------------------
    def apply(self, batch: DataFrame, batch_id: int, query_id: str = "") -> None:
        run_id = f"{query_id}-batch-{batch_id}"
        batch = batch.persist()
        try:
            while self.ws.find_run(run_id) is None:
                try:
                    self._apply(batch, run_id, self.ws.latest())
                except StaleCommit:
                    continue
        finally:
            batch.unpersist()

    def _apply(self, batch: DataFrame, run_id: str, base) -> None:
        counts = {r["table"]: r["count"] for r in batch.groupBy("table").count().collect()}
        new: dict[str, DataFrame] = {}
        added: dict[str, list[str]] = {}
        for name in EXTRACTS:
            if counts.get(name, 0) == 0:
                new[name] = self.spark.createDataFrame([], EXTRACTS[name])
                added[f"raw_{name}"] = []
                continue
            path, _ = self.ws.write_table(batch.filter(F.col("table") == name).select(f"{name}.*"), f"raw_{name}")
            added[f"raw_{name}"] = [path]
            new[name] = self.spark.read.parquet(path)

        def staged(name: str) -> DataFrame:
            paths = (base.tables[f"raw_{name}"].paths if base and f"raw_{name}" in base.tables else [])
            paths = paths + added[f"raw_{name}"]
            if not paths:
                return self.spark.createDataFrame([], EXTRACTS[name])
            return self.spark.read.parquet(*paths)

        orders = staged("shop_orders").withColumns({c: parse_timestamp_lenient(c) for c in ORDER_MILESTONES})
        lines = staged("order_lines").withColumn("pickup_limit_date", parse_timestamp_lenient("pickup_limit_date"))
        feedback = staged("order_feedback").withColumns(
            {c: parse_timestamp_strict(c, c) for c in FEEDBACK_TIMESTAMPS})
        users, payments = staged("shop_users"), staged("order_payments")
        if base is None:
            # Every row is new, so every order is affected.
            self._rebuild(run_id, base, counts, new, added, orders, lines, feedback, users, payments, None)
            return

        affected = reduce(DataFrame.unionByName, [
            new["shop_orders"].select("order_id"),
            new["order_lines"].select("order_id"),
            new["order_payments"].select("order_id"),
            new["order_feedback"].select("order_id"),
            orders.join(new["shop_users"].select("user_name").distinct(), "user_name", "left_semi").select("order_id"),
            lines.join(new["shop_products"].select("product_id").distinct(), "product_id", "left_semi").select("order_id"),
            lines.join(new["shop_sellers"].select("seller_id").distinct(), "seller_id", "left_semi").select("order_id"),
            feedback.join(new["order_feedback"].select("feedback_id").distinct(), "feedback_id", "left_semi")
            .select("order_id"),
        ]).distinct().persist()
        try:
            self._rebuild(run_id, base, counts, new, added, orders, lines, feedback, users, payments,
                          affected)
        finally:
            affected.unpersist()

    def _rebuild(self, run_id, base, counts, new, added, orders, lines, feedback, users, payments,
                 affected) -> None:
        before = base.seq if base else 0
        max_keys = {t: (base.tables[t].max_key if base and t in base.tables else 0) for t in KEYS}

        def next_key(name: str) -> int:
            return max_keys[name] + 1

        def keep(name: str, df: DataFrame) -> DataFrame:
            # Keys run next_key .. next_key + n - 1, so the new maximum follows
            # from the row count the write reports.
            path, n = self.ws.write_table(df, name)
            added[name] = [path]
            max_keys[name] += n
            return self.spark.read.parquet(path)

        sources = {"dim_feedback": new["order_feedback"].select("feedback_id", "feedback_score"),
                   "dim_seller": new["shop_sellers"], "dim_product": new["shop_products"]}
        dims = {}
        for name, rows in sources.items():
            old = self._table(base, name)
            if counts.get({"dim_feedback": "order_feedback", "dim_seller": "shop_sellers",
                           "dim_product": "shop_products"}[name], 0) == 0:
                dims[name] = old if old is not None else self.spark.createDataFrame([], WAREHOUSE[name])
                continue
            fresh = keep(name, surrogate_keys(rows, KEYS[name], next_key(name)))
            dims[name] = fresh if old is None else old.unionByName(fresh)

        def for_affected(df: DataFrame) -> DataFrame:
            return df if affected is None else df.join(affected, "order_id", "left_semi")

        op_rows = order_payment_rows(for_affected(orders), users, for_affected(payments)).withColumn(
            "payment_value", truncate_to_int("payment_value"))
        op_new = keep("dim_order_payment", surrogate_keys(op_rows, "order_id_sk", next_key("dim_order_payment"))
                      .withColumn("batch", F.lit(before + 1).cast("long")))
        # Fact rows of the affected orders only look up those orders' rows.
        rows = fact_rows(for_affected(orders), for_affected(lines), for_affected(feedback),
                         dims["dim_feedback"], dims["dim_seller"], dims["dim_product"], op_new)
        filled = fill_fact(rows, keep=("order_id",))
        keyed = surrogate_keys(filled.select(*FACT_COLUMNS, "order_id"), "factid", next_key("fact_orders"))
        keep("fact_orders", keyed.withColumn("batch", F.lit(before + 1).cast("long")))

        tables = {}
        for name in STATE_TABLES:
            prev = base.tables[name].paths if base and name in base.tables else []
            tables[name] = TableEntry(prev + added.get(name, []), 0, 0, max_keys.get(name, 0))
        self.ws.commit(run_id, "", "stream", tables, base=before)

    def compact(self) -> None:
        """Rewrite every table that spans several data folders as its current rows.

        Run it now and then, apart from the stream.  Keys do not change.  If a
        micro-batch is published meanwhile, ``StaleCommit`` is raised and the
        tables stay as they are.
        """
        base = self.ws.latest()
        if base is None:
            return
        tables = dict(base.tables)
        for name, entry in base.tables.items():
            if len(entry.paths) > 1:
                path, n = self.ws.write_table(self._current(base, name), name)
                tables[name] = TableEntry([path], n, 0, entry.max_key)
        self.ws.commit(f"compact-{base.seq}", base.origin, "compact", tables, base=base.seq)


def maintain_fact(
    spark: SparkSession, source: str, root: str, checkpoint: str,
    max_files_per_trigger: int | None = None, available_now: bool = True,
):
    """Start (or resume) the streaming fact over the extracts in ``source``."""
    state = StreamingFact(spark, root)
    query_id = hashlib.sha256(checkpoint.encode()).hexdigest()[:12]
    writer = (
        extract_streams(spark, source, max_files_per_trigger).writeStream
        .foreachBatch(lambda batch, batch_id: state.apply(batch, batch_id, query_id))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return state
    writer.start()
    return state


def streaming_fact_append(spark: SparkSession, source: str) -> DataFrame:
    """Catch up on the extract streams of ``source``; returns the fact."""
    tag = hashlib.sha256(source.rstrip("/").encode()).hexdigest()[:16]
    root = f"{default_store(spark)}/streams/streaming_fact_append-{tag}"
    return maintain_fact(spark, source, f"{root}/state", f"{root}/checkpoint").fact()
