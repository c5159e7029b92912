"""Components against all pairs of made-up texts with copies and shared passages."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from marketstar.llm.ngram_join import link_documents
from marketstar.llm.text import Tables


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()


def expected(rows):
    sets = [shingle_set(t) for _, t in rows]
    head = list(range(len(rows)))

    def find(k):
        while head[k] != k:
            k = head[k]
        return k

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * min(len(a), len(b)) >= 85 * max(len(a), len(b)) and 100 * len(a & b) >= 85 * len(a | b):
                head[find(i)] = find(j)
    first = {}
    for k, (doc_id, _) in enumerate(rows):
        first[find(k)] = min(first.get(find(k), doc_id), doc_id)
    return sorted((doc_id, len(sets[k]), first[find(k)]) for k, (doc_id, _) in enumerate(rows))


def made_up(seed):
    rng = random.Random(seed)
    vocabulary = [a + b + c for a in "ka lo mi né tu sa".split() for b in "ra ri ro pe pi zu".split() for c in ("", "n", "st")]
    words = lambda n: rng.choices(vocabulary, k=n)
    passages = [words(60) for _ in range(4)]
    rows = []
    for base in range(25):
        own = words(rng.choice([1, 2, 3, 4, 5, 8, 14, 17, 30, 60, 150, 500]))
        for _ in range(rng.choice([1, 2, 3, 6])):
            copy = list(own)
            for _ in range(rng.randrange(0, 1 + len(own) // 40 + (base % 3 == 0))):
                copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
            rows.append(" ".join(copy))
            own = copy if base % 2 else own  # chains of copies of copies, or stars
    for k in range(60):  # made of shared passages for the most part
        rows.append(" ".join(sum(rng.sample(passages, 2), []) + words(k % 7)))
    template = words(220)
    for _ in range(120):  # a large group of near copies, some of them beyond the limit
        copy = list(template)
        for _ in range(rng.randrange(9)):
            copy[rng.randrange(len(copy))] = rng.choice(vocabulary)
        rows.append(" ".join(copy))
    rows += [None, "", " \n", "One", "one", "one two", "ONE\ttwo", rows[-1], rows[-1].upper().replace("É", "é")]
    ids = rng.sample(range(10_000), len(rows))
    return list(zip(ids, rows, strict=True))


@pytest.mark.parametrize("seed", [1, 2])
def test_against_all_pairs(spark, seed):
    rows = made_up(seed)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, set_id int").repartition(5)
    assert sorted(map(tuple, link_documents(docs).collect())) == expected(rows)


def test_rows_without_id_and_repeated_rows(spark):
    docs = spark.createDataFrame([(5, "a b c d e"), (5, "a b c d e"), (None, "a b c d e"), (None, "x"), (7, "A b  c d e")], "doc_id long, text string")
    got = sorted(map(tuple, link_documents(docs).collect()), key=str)
    assert got == sorted([(5, 2, 5), (5, 2, 5), (None, 2, 5), (None, 1, None), (7, 2, 5)], key=str)


def test_empty_table(spark):
    assert link_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_whole_sets_are_built_for_likely_pairs_only(spark, monkeypatch):
    passages = [" ".join(f"w{k}x{i}" for i in range(300)) for k in range(21)]
    texts = [f"{a} {b}" for a, b in zip(passages, passages[1:])]  # each shares a third with the next
    held, write = [], Tables.written

    def spied(tables, frame):
        table = write(tables, frame)
        held.extend(table.agg(F.coalesce(F.sum(F.length(c)), F.lit(0))).first()[0] for c, kind in table.dtypes if kind == "binary")
        return table

    monkeypatch.setattr(Tables, "written", spied)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.component_id for r in link_documents(docs).collect()} == set(range(20))
    assert 0 < sum(held) < 8 * sum(len(shingle_set(t)) for t in texts) / 4
