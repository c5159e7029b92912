"""Extract reports checked against brute force over the collected rows."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict

from marketstar.sources.extracts import Extracts


def test_seller_handover_days_match_brute_force(spark, data_dir):
    from marketstar.functions import parse_timestamp_lenient
    from marketstar.plans.analytics import seller_handover_days

    ex = Extracts(spark, str(data_dir / "sf0.01"))
    got = {r.seller_id: r for r in seller_handover_days(ex).collect()}
    lines = ex.raw("order_lines").distinct().withColumn("lim", parse_timestamp_lenient("pickup_limit_date"))
    orders = ex.orders.distinct().select("order_id", "order_approved_date", "pickup_date")
    per_seller = defaultdict(list)
    for r in lines.join(orders, "order_id").collect():
        if r.order_approved_date is None or r.pickup_date is None:
            continue
        d = (r.pickup_date - r.order_approved_date).total_seconds() / 86400.0
        per_seller[r.seller_id].append((d, r.lim is not None and r.pickup_date > r.lim))
    assert set(got) == set(per_seller)
    for seller, items in per_seller.items():
        days = sorted(d for d, _ in items)
        r = got[seller]
        assert r.lines == len(items)
        assert abs(r.mean_days - statistics.fmean(days)) < 1e-9
        assert abs(r.median_days - days[math.ceil(len(days) / 2) - 1]) < 1e-9
        assert abs(r.p90_days - days[math.ceil(0.9 * len(days)) - 1]) < 1e-9
        assert abs(r.after_limit_share - sum(1 for _, a in items if a) / len(items)) < 1e-9
