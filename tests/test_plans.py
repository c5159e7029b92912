"""Physical plan checks: no Python in the hot path, scans pruned, only the
bounded calendar broadcast by hint, no single-partition window over data
that grows."""

from __future__ import annotations

import contextlib
import io

import pytest

from marketstar.plans import analytics as A
from marketstar.plans import questions as Q
from marketstar.plans.warehouse import ensure_warehouse
from marketstar.sources.extracts import Extracts


@pytest.fixture(scope="module")
def source(data_dir):
    return str(data_dir / "sf0.001")


def plan(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_reports_use_no_python(spark, source):
    w = ensure_warehouse(spark, source)
    ex = Extracts(spark, source)
    for df in [Q.orders_by_state(w), Q.busiest_route(w), Q.delivery_delay_by_state(w),
               A.seller_scorecard(ex), A.approx_delivery_days_quantiles(ex)]:
        text = plan(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_scan_reads_only_needed_columns(spark, source):
    ex = Extracts(spark, source)
    text = plan(A.order_status_counts(ex))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line or "FileScan" in line]
    joined = " ".join(read_schema)
    assert "order_status" in joined and "delivered_date" not in joined


def test_filter_is_pushed_to_the_scan(spark, source):
    ex = Extracts(spark, source)
    df = ex.raw("shop_orders").filter("order_status = 'delivered'").select("order_id")
    assert "PushedFilters: [IsNotNull(order_status), EqualTo(order_status,delivered)]" in plan(df)


def test_only_the_calendar_is_broadcast_by_hint(spark, source):
    w = ensure_warehouse(spark, source)
    text = plan(Q.peak_season(w), "extended")
    analyzed = text.split("== Analyzed Logical Plan ==")[1].split("== Optimized Logical Plan ==")[0]
    assert analyzed.count("ResolvedHint") == 1
    hinted = analyzed.split("ResolvedHint")[1]
    assert "datekey" in hinted


def test_late_rate_windows_nothing(spark, source):
    w = ensure_warehouse(spark, source)
    assert "Window" not in plan(Q.late_rate_by_state(w))
