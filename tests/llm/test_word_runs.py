"""Periodic runs against trying every period at every word."""

from __future__ import annotations

import hashlib
import random

from marketstar.llm.word_runs import SHORTEST, collapse_runs, find_runs, run_digests


def brute_force(words):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(SHORTEST, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_of_random_texts():
    random.seed(5)
    for _ in range(1500):
        texts = []
        for _ in range(random.choice([1, 4])):
            n, kinds = random.choice([0, 1, 11, 12, 40, 150]), random.choice([1, 2, 3, 6, 60])
            words = [b"%d" % random.randrange(kinds) for _ in range(n)]
            if n and random.random() < 0.6:
                first, period = random.randrange(n), 1 + random.randrange(n // 2 + 1)
                words = [words[k if k < first else first + (k - first) % period] for k in range(n)]
            texts.append(words)
        runs, of_text = find_runs(texts)
        for k, words in enumerate(texts):
            assert [tuple(r) for r in runs[of_text == k].tolist()] == brute_force(words)


def test_odd_rows(spark):
    again = "to be or not " * 5
    rows = [(1, None, 1), (2, "", 1), (None, again, 1), (3, "x " + again + "to y", 1), (3, "x " + again + "to y", 1), (4, "  é\t" * 6, 1), (5, "a b " * 300_000, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_runs int")
    found = sorted((tuple(r) for r in collapse_runs(docs).collect()), key=str)
    none = (0, None, None, None, None, [], [], [])
    assert found == sorted([
        (1, *none, ""), (2, *none, ""), (None, 1, 0, 20, 4, 5000, [0], [20], [4], "to be or not"),
        *2 * [(3, 1, 1, 21, 4, 5250, [1], [21], [4], "x to be or not y")],
        (4, 1, 0, 12, 2, 6000, [0], [12], [2], "  é"), (5, 1, 0, 600_000, 2, 300_000_000, [0], [600_000], [2], "a b"),
    ], key=str)
    assert collapse_runs(docs.limit(0)).collect() == []


def test_digests(spark):
    docs = spark.createDataFrame([(1, "a " * 12 + "b " * 13), (2, "a b")], "doc_id long, text string")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert sorted(tuple(r) for r in run_digests(collapse_runs(docs)).collect()) == [
        (1, 2, 12, 13, 1, 13000, digest("0,12,1\n12,13,1\n"), digest("a b")), (2, 0, None, None, None, None, digest(""), digest("a b"))]
