"""Bringing a warehouse up to date with a later extract, and loading one although
some source rows break its rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketstar.functions import parse_timestamp_lenient, truncate_to_int
from marketstar.operators.keys import surrogate_keys
from marketstar.plans import dimensions as dims
from marketstar.plans import warehouse as WH
from marketstar.plans.fact import fact_rows, fill_fact
from marketstar.session import default_store
from marketstar.sources.extracts import Extracts, UpdatedExtracts
from marketstar.sources.schemas import EXTRACTS, LOAD_ORDER, MAX_TEXT_LENGTH, PRIMARY_KEYS, TIMESTAMPS
from marketstar.sources.store import StaleCommit, TableEntry, WarehouseStore

REFRESH_REPORT = "table_name string, rows_before bigint, rows_kept bigint, rows_added bigint, rows_after bigint"

RULES = ["bad_timestamp", "long_text", "outside_calendar"]
ACCEPTED = "accepted"
QUARANTINE = "quarantined_rows"


def match_rows(old: DataFrame, new: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Rows of ``old`` that ``new`` has too, with their keys, and rows that only
    ``new`` has, without.

    Rows are equal if all columns but ``key`` are, NULL equal to NULL.  Copies count one
    by one: of surplus old ones, those with the smallest keys stay.
    """
    columns = [c for c in old.columns if c != key]
    # Old and new copies of a row meet in one shuffle: the old ones first, by key.
    both = old.withColumn("_old", F.lit(1)).unionByName(new.select(*columns).withColumn("_old", F.lit(0)), allowMissingColumns=True)
    copies = Window.partitionBy(*columns)
    met = both.withColumns({
        "_copy": F.row_number().over(copies.orderBy(F.desc("_old"), key)),
        "_had": F.sum("_old").over(copies),
        "_wanted": F.sum(1 - F.col("_old")).over(copies),
    })
    kept = met.where((F.col("_old") == 1) & (F.col("_copy") <= F.col("_wanted"))).select(*old.columns)
    added = met.where((F.col("_old") == 0) & (F.col("_copy") - F.col("_had") > F.col("_had"))).select(*columns)
    return kept, added


def refresh_load(spark: SparkSession, earlier: Extracts, later: Extracts, store: str | None = None) -> DataFrame:
    """Replace what has changed since ``earlier``, which the warehouse at ``store`` was
    loaded from, by what ``later`` says.

    Surrogate keys aside, the warehouse then holds what a load of both extracts would
    write, the later one taking precedence.  Unchanged rows keep their keys, new ones
    continue from the largest old key, and stale ones go.  A second refresh
    with the same extracts changes and publishes nothing.  Returns ``table_name,
    rows_before, rows_kept, rows_added, rows_after``.
    """
    ws = WarehouseStore(spark, store or default_store(spark))
    while True:
        try:
            return _refresh(spark, ws, UpdatedExtracts(earlier, later))
        except StaleCommit:
            continue


def _refresh(spark: SparkSession, ws: WarehouseStore, ex: Extracts) -> DataFrame:
    base = ws.latest()
    old = WH.Warehouse.from_store(ws, base)
    entries, report = dict(base.tables), {t: (base.tables[t].row_count, base.tables[t].row_count, 0) for t in LOAD_ORDER}

    def renew(table: str, rows: DataFrame) -> DataFrame:
        """Write the table's kept and added rows; returns them."""
        key, before = PRIMARY_KEYS[table], old.table(table)
        kept, added = match_rows(before, rows, key)
        start = before.agg(F.coalesce(F.max(key), F.lit(0))).first()[0] + 1
        written = [ws.write_table(WH._conformed(part, table), table) for part in (kept, surrogate_keys(added, key, start))]
        paths, counts = [path for path, _ in written], [n for _, n in written]
        # The largest key may have gone; the next append looks it up.
        entries[table] = TableEntry(paths, sum(counts), counts[1], 0)
        report[table] = (base.tables[table].row_count, *counts)
        return spark.read.parquet(*paths)

    guard = WH.guard_text_length
    addresses = dims.order_payment_rows(guard(ex.orders.select("order_id", "order_status", "user_name")), guard(ex.users), guard(ex.payments))
    rows = {
        "dim_feedback": guard(ex.feedback).select("feedback_id", "feedback_score"),
        "dim_seller": guard(ex.sellers),
        "dim_product": guard(ex.products),
        "dim_order_payment": addresses.withColumn("payment_value", truncate_to_int("payment_value")),
    }
    renewed = WH._in_parallel({t: (lambda t=t: renew(t, rows[t])) for t in rows})
    fact = fact_rows(ex.orders, ex.lines, ex.feedback, *(renewed[t] for t in ("dim_feedback", "dim_seller", "dim_product", "dim_order_payment")))
    renewed["fact_orders"] = renew("fact_orders", fill_fact(fact))
    if any(before != kept or added for before, kept, added in report.values()):
        merged = WH.Warehouse(dim_date=old.dim_date, dim_time=old.dim_time, **renewed)
        for table, audit in WH.load_audits(ex, merged, {t: entries[t].row_count for t in LOAD_ORDER}).items():
            path, n = ws.write_table(audit, table)
            entries[table] = TableEntry([path], n, n)
        ws.commit(WH._run_id("refresh", base.seq, ws.root), base.origin, "refresh", entries, base=base.seq)
    return spark.createDataFrame([(t, *report[t], sum(report[t][1:])) for t in LOAD_ORDER], REFRESH_REPORT)


def broken_rule(name: str) -> Column:
    """The first of :data:`RULES` that a raw row of extract ``name`` breaks, or ``accepted``."""
    times = TIMESTAMPS.get(name, [])
    texts = [f.name for f in EXTRACTS[name] if isinstance(f.dataType, T.StringType) and f.name not in times]
    any_of = lambda tests: F.coalesce(F.greatest(F.lit(False), F.lit(False), *tests), F.lit(False))
    unparsed = [F.col(c).isNotNull() & parse_timestamp_lenient(c).isNull() for c in times if name == "order_feedback"]
    first, last = (F.lit(day).cast("date") for day in (dims.CALENDAR_START, dims.CALENDAR_END))
    outside = [~F.to_date(parse_timestamp_lenient(c)).between(first, last) for c in times]
    return (
        F.when(any_of(unparsed), RULES[0])
        .when(any_of([F.length(c) > MAX_TEXT_LENGTH for c in texts]), RULES[1])
        .when(any_of(outside), RULES[2])
        .otherwise(ACCEPTED)
    )


class AcceptedExtracts(Extracts):
    """The rows of ``extracts`` that break no rule of the warehouse."""

    selection = "|accepted"

    def __init__(self, extracts: Extracts):
        super().__init__(extracts.spark, extracts.source, layout=extracts.layout)
        self.extracts = extracts

    def raw(self, name: str) -> DataFrame:
        return self.extracts.raw(name).where(broken_rule(name) == ACCEPTED)


def quarantine_load(spark: SparkSession, source: str, store: str | None = None) -> DataFrame:
    """Load the warehouse from the rows that break none of its rules.

    A row is set aside for the first rule it breaks: a feedback timestamp that is no
    timestamp, text that is too long for the warehouse, or a timestamp outside the
    calendar.  Rows set aside are published with the warehouse, in the table
    ``quarantined_rows`` (``table_name``, ``rule``, and ``record``, the row as JSON).
    Returns the number of rows for every table and outcome.
    """
    ws, ex = WarehouseStore(spark, store or default_store(spark)), Extracts(spark, source)
    judged = {t: ex.raw(t).withColumn("_rule", broken_rule(t)) for t in EXTRACTS}
    done = WH._load(spark, ws, AcceptedExtracts(ex))
    if QUARANTINE not in done.tables:
        rejected = None
        for t, rows in judged.items():
            part = rows.where(F.col("_rule") != ACCEPTED).select(F.lit(t).alias("table_name"), F.col("_rule").alias("rule"), F.to_json(F.struct(*EXTRACTS[t].names)).alias("record"))
            rejected = part if rejected is None else rejected.unionByName(part)
        path, n = ws.write_table(rejected, QUARANTINE)
        ws.commit(done.run_id, done.origin, done.mode, done.tables | {QUARANTINE: TableEntry([path], n, n)})
    counts = None
    for t, rows in judged.items():
        part = rows.groupBy(F.col("_rule").alias("outcome")).agg(F.count("*").alias("rows")).withColumn("table_name", F.lit(t))
        counts = part if counts is None else counts.unionByName(part)
    outcomes = spark.createDataFrame([(t, o) for t in EXTRACTS for o in [ACCEPTED, *RULES]], "table_name string, outcome string")
    return outcomes.join(counts, ["table_name", "outcome"], "left").select("table_name", "outcome", F.coalesce("rows", F.lit(0)).alias("rows"))
