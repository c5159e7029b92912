"""The streaming fact ends equal to the batch fact, whatever the arrival
order, batching and restarts, comparing the dimension rows keys point at."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.plans.warehouse import ensure_warehouse
from marketstar.sources.schemas import EXTRACTS
from marketstar.streaming.fact import StreamingFact, maintain_fact

from tests.micro import ROWS, write_extracts

# Arrival order: lines and feedback before their orders, orders before their
# accounts, products and sellers last; then some repeats and one repeated
# feedback form (which, like any source row, adds a feedback key).
ARRIVALS = [
    {"order_lines": ROWS["order_lines"][:3], "order_feedback": ROWS["order_feedback"][:2]},
    {"shop_orders": ROWS["shop_orders"], "order_lines": ROWS["order_lines"][3:]},
    {"shop_users": ROWS["shop_users"], "order_payments": ROWS["order_payments"][:3]},
    {"shop_sellers": ROWS["shop_sellers"], "shop_products": ROWS["shop_products"],
     "order_payments": ROWS["order_payments"][3:], "order_feedback": ROWS["order_feedback"][2:]},
    {"shop_orders": ROWS["shop_orders"][:2], "order_feedback": ROWS["order_feedback"][:1]},
]


def resolved(fact: DataFrame, dims: dict[str, DataFrame]) -> list[tuple]:
    """Fact rows with each key replaced by the content of the row it names."""
    links = {"orderuser_fk": ("dim_order_payment", "order_id_sk"), "product_fk": ("dim_product", "product_id_sk"),
             "seller_fk": ("dim_seller", "seller_id_sk"), "feedback_fk": ("dim_feedback", "feedback_sk")}
    out = fact.drop("factid")
    for fk, (dim, key) in links.items():
        d = dims[dim]
        content = F.struct(*[c for c in d.columns if c != key]).alias(f"{fk}_row")
        out = out.join(d.select(F.col(key).alias(fk), content), fk, "left").drop(fk)
    return sorted((tuple(r) for r in out.collect()), key=repr)


def test_streaming_fact_equals_batch_fact(spark, scratch):
    full = scratch / f"full-{uuid.uuid4().hex[:6]}"
    full.mkdir()
    rows = {k: list(v) for k, v in ROWS.items()}
    rows["order_feedback"] = ROWS["order_feedback"] + ROWS["order_feedback"][:1]
    rows["shop_orders"] = ROWS["shop_orders"] + ROWS["shop_orders"][:2]
    w = ensure_warehouse(spark, write_extracts(spark, full, rows))

    src = scratch / f"arrivals-{uuid.uuid4().hex[:6]}"
    src.mkdir()
    root, checkpoint = str(scratch / f"sf-{uuid.uuid4().hex[:6]}"), str(scratch / f"ck-{uuid.uuid4().hex[:6]}")
    for i, arrival in enumerate(ARRIVALS):
        for name, data in arrival.items():
            spark.createDataFrame(data, EXTRACTS[name]).coalesce(1).write.parquet(str(src / f"{name}-{i}.parquet"))
        maintain_fact(spark, str(src), root, checkpoint)

    state = StreamingFact(spark, root)
    fact = state.fact()
    assert fact.count() == w.fact_orders.count()
    assert fact.select("factid").distinct().count() == fact.count()
    stream_dims = {t: state._table(state.ws.latest(), t).drop("batch") for t in
                   ("dim_order_payment", "dim_product", "dim_seller", "dim_feedback")}
    stream_dims["dim_order_payment"] = stream_dims["dim_order_payment"]
    batch_dims = {t: w.table(t) for t in stream_dims}
    assert resolved(fact, stream_dims) == resolved(w.fact_orders, batch_dims)

    # Restarting with nothing new changes nothing.
    maintain_fact(spark, str(src), root, checkpoint)
    assert resolved(StreamingFact(spark, root).fact(), stream_dims) == resolved(w.fact_orders, batch_dims)


def test_streaming_fact_over_chunked_arrivals(spark, scratch, data_dir):
    """The smallest extract, every table cut into three chunks by a hash of
    the row, arriving in an order where lines, payments and feedback come
    before their orders and accounts, sellers and products come last."""
    source = str(data_dir / "sf0.001")
    w = ensure_warehouse(spark, source)
    src = scratch / f"chunks-{uuid.uuid4().hex[:6]}"
    src.mkdir()
    root, checkpoint = str(scratch / f"sfc-{uuid.uuid4().hex[:6]}"), str(scratch / f"ckc-{uuid.uuid4().hex[:6]}")
    groups = [["order_lines", "order_feedback", "order_payments"], ["shop_orders"],
              ["shop_users", "shop_sellers", "shop_products"]]
    for chunk in range(3):
        for group in groups:
            for name in group:
                raw = spark.read.parquet(f"{source}/{name}.parquet")
                part = raw.filter(F.abs(F.xxhash64(*raw.columns)) % 3 == chunk)
                part.coalesce(1).write.parquet(str(src / f"{name}-{chunk}.parquet"))
            maintain_fact(spark, str(src), root, checkpoint)
    state = StreamingFact(spark, root)
    dims = {t: state._table(state.ws.latest(), t).drop("batch") for t in
            ("dim_order_payment", "dim_product", "dim_seller", "dim_feedback")}
    assert resolved(state.fact(), dims) == resolved(w.fact_orders, {t: w.table(t) for t in dims})


def test_lines_arriving_through_a_second_stream_replace_provisional_rows(spark, scratch):
    root = str(scratch / f"two-{uuid.uuid4().hex[:6]}")
    w = ensure_warehouse(spark, write_extracts(spark, scratch / f"whole-{uuid.uuid4().hex[:6]}"))
    arrivals = [{k: v for k, v in ROWS.items() if k not in ("order_lines", "shop_users")}, {"shop_users": ROWS["shop_users"]}, {"order_lines": ROWS["order_lines"]}]
    for i, stream in enumerate(("first", "first", "second")):
        src = scratch / f"{stream}-{root[-6:]}"
        for name, data in arrivals[i].items():
            spark.createDataFrame(data, EXTRACTS[name]).coalesce(1).write.parquet(str(src / f"{name}-{i}.parquet"))
        state = maintain_fact(spark, str(src), root, f"{src}-checkpoint")
    dims = {t: state.dimension(t) for t in ("dim_order_payment", "dim_product", "dim_seller", "dim_feedback")}
    assert resolved(state.fact(), dims) == resolved(w.fact_orders, {t: w.table(t) for t in dims})


def test_compaction_keeps_the_current_rows(spark, scratch):
    src = scratch / f"compact-{uuid.uuid4().hex[:6]}"
    src.mkdir()
    root, checkpoint = str(scratch / f"cp-{uuid.uuid4().hex[:6]}"), str(scratch / f"cpk-{uuid.uuid4().hex[:6]}")
    for i, arrival in enumerate(ARRIVALS):
        for name, data in arrival.items():
            spark.createDataFrame(data, EXTRACTS[name]).coalesce(1).write.parquet(str(src / f"{name}-{i}.parquet"))
        maintain_fact(spark, str(src), root, checkpoint)
    state = StreamingFact(spark, root)
    state.compact()
    assert all(len(entry.paths) <= 1 for entry in state.ws.latest().tables.values())
    full = scratch / f"cfull-{uuid.uuid4().hex[:6]}"
    full.mkdir()
    rows = {k: list(v) for k, v in ROWS.items()}
    rows["order_feedback"] = ROWS["order_feedback"] + ROWS["order_feedback"][:1]
    rows["shop_orders"] = ROWS["shop_orders"] + ROWS["shop_orders"][:2]
    w = ensure_warehouse(spark, write_extracts(spark, full, rows))
    dims = {t: state._table(state.ws.latest(), t).drop("batch") for t in
            ("dim_order_payment", "dim_product", "dim_seller", "dim_feedback")}
    assert resolved(state.fact(), dims) == resolved(w.fact_orders, {t: w.table(t) for t in dims})
