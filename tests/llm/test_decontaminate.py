"""Leaks against a plain search of all windows of made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from marketstar.llm import decontaminate
from marketstar.llm.decontaminate import find_leaks


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return [tuple(words[k : k + 5]) for k in range(len(words) - 4)]


def expected(docs, items):
    out = {}
    for doc_id, text in docs:
        own = shingles(text)
        for item_id, item in items:
            want = Counter(shingles(item))
            n = sum(want.values())
            for start in range(len(own)) if n else ():
                window = Counter(own[start : start + n])
                score = sum((window & want).values()) / sum((window | want).values())
                if score >= 0.8:
                    out[doc_id, item_id] = max(out.get((doc_id, item_id), 0), score)
    return {k: pytest.approx(s) for k, s in out.items()}


def made_up():
    rng = random.Random(11)
    vocabulary = [a + b for a in "ka lo mi né tu sa".split() for b in "ra ri ro pe pi zu".split()]
    words = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(k, words(rng.randrange(12, 60)).capitalize() + ".") for k in range(25)]
    docs = []
    for doc_id in range(120):
        text = words(rng.randrange(3, 200))
        if doc_id % 2:
            own = rng.choice(items)[1].split()
            for _ in range(doc_id % 5 - 1):
                own[rng.randrange(len(own))] = rng.choice(["changed", "", "two words"])
            text += ".%%%\n" + " ".join(own) + "%%% " + words(20)
        docs.append((doc_id, text))
    items += [(100, "four words are few"), (101, None), (102, ""), (103, items[0][1]), (104, "one two three four five")]
    docs += [(900, None), (901, ""), (902, items[1][1]), (903, (items[2][1] + " ") * 3), (904, "ONE, two; three four five!"), (902, items[1][1]), (905, items[3][1][5:])]
    return docs, items


@pytest.mark.parametrize("broadcast", [True, False])
def test_against_all_windows(spark, broadcast, monkeypatch):
    if not broadcast:
        monkeypatch.setattr(decontaminate, "BROADCAST_SHINGLES", 0)
    docs, items = made_up()
    got = find_leaks(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, size string"),
        spark.createDataFrame([(*i, 1.0) for i in items], "item_id long, text string, similarity double"),
    ).collect()
    assert {(r.doc_id, r.item_id): r.similarity for r in got} == expected(docs, items)
    assert len(got) > 30


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([], "item_id long, text string")
    assert find_leaks(docs, items).count() == 0
