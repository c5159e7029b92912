"""The previous-row operator equals a per-group window, also when one group
holds most rows, and the purchase-interval report equals a brute force."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketstar.operators.sequence import with_previous
from marketstar.plans.analytics import repeat_purchase_interval
from marketstar.sources.extracts import Extracts


def test_matches_a_window_lag(spark):
    # Made-up rows: group "hot" holds most rows; NULL groups and ties included.
    rows = [("hot", i % 50, i) for i in range(400)] + [(f"g{i % 7}", i, i) for i in range(60)] + [(None, 3, 1), (None, 1, 2)]
    df = spark.createDataFrame(rows, "g string, t int, v int").repartition(5)
    got = with_previous(df, ["g"], ["t", "v"], ["v"]).select("g", "t", "v", "prev_v")
    w = Window.partitionBy("g").orderBy("t", "v")
    expected = df.select("g", "t", "v", F.lag("v").over(w).alias("prev_v"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)


def test_purchase_intervals_match_brute_force(spark, data_dir):
    ex = Extracts(spark, str(data_dir / "sf0.01"))
    got = {r.user_name: r for r in repeat_purchase_interval(ex).collect()}
    firsts = (ex.orders.filter(F.col("user_name").isNotNull() & F.col("order_date").isNotNull())
              .groupBy("user_name", "order_id").agg(F.min("order_date").alias("d")).collect())
    per_user = defaultdict(list)
    for r in firsts:
        per_user[r.user_name].append((r.d, r.order_id))
    expected = {}
    for user, items in per_user.items():
        items.sort()
        gaps = [(b[0] - a[0]).total_seconds() / 86400.0 for a, b in zip(items, items[1:])]
        if gaps:
            expected[user] = (len(items), gaps)
    assert set(got) == set(expected)
    for user, (n, gaps) in expected.items():
        r = got[user]
        assert (r.orders, r.gaps) == (n, len(gaps))
        assert abs(r.mean_gap_days - statistics.fmean(gaps)) < 1e-9
        # The summary is exact below its accuracy: the value of rank ceil(n / 2).
        ordered = sorted(gaps)
        assert abs(r.median_gap_days - ordered[math.ceil(len(gaps) / 2) - 1]) < 1e-9

