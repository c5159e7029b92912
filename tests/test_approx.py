"""Approximate reports stay within their stated bounds of the exact answers
computed by brute force over the same rows."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from marketstar.plans import analytics as A
from marketstar.plans import questions as Q
from marketstar.plans.warehouse import ensure_warehouse
from marketstar.sources.extracts import Extracts


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def source(request, data_dir):
    folder = data_dir / request.param
    if not folder.exists():
        folder = data_dir.parent / request.param
    if not folder.exists():
        pytest.skip(f"{request.param} not found")
    return str(folder)


def test_approx_orders_by_state_within_two_percent(spark, source):
    w = ensure_warehouse(spark, source)
    exact = {r.customer_state: r.no_orders for r in Q.orders_by_state(w).collect()}
    approx = {r.customer_state: r.approx_orders for r in Q.approx_orders_by_state(w).collect()}
    assert set(approx) == set(exact)
    for state, n in exact.items():
        assert abs(approx[state] - n) <= 0.02 * n, state


def test_delivery_day_quantiles_within_rank_bound(spark, source):
    ex = Extracts(spark, source)
    got = {r.customer_state: r for r in A.approx_delivery_days_quantiles(ex).collect()}
    orders = ex.orders.distinct().filter(F.col("order_date").isNotNull() & F.col("delivered_date").isNotNull())
    rows = orders.join(ex.users.distinct(), "user_name").select(
        "customer_state", "order_id",
        F.datediff(F.to_date("delivered_date"), F.to_date("order_date")).alias("days"),
    ).collect()
    values, ids = defaultdict(list), defaultdict(set)
    for r in rows:
        values[r.customer_state].append(r.days)
        ids[r.customer_state].add(r.order_id)
    assert set(got) == set(values)
    for state, vals in values.items():
        vals.sort()
        n = len(vals)
        slack = max(1, math.floor(0.01 * n))
        assert got[state].delivered_orders == len(ids[state])
        for q, v in ((0.5, got[state].p50_days), (0.9, got[state].p90_days)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= slack, (state, q)


def test_top_products_bounds(spark, source):
    ex = Extracts(spark, source)
    lines = ex.raw("order_lines").distinct()
    n = lines.count()
    exact = {r.product_id: r.c for r in lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.product_id: r.est_lines for r in A.approx_top_products(ex).collect()}
    for p, c in exact.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.005 * n:
            assert p not in got
    for p, est in got.items():
        assert abs(est - exact[p]) <= 0.001 * n
