"""Shared lines against a plain count over made-up documents."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from marketstar.llm.line_dedup import drop_shared_lines, line_digests

SPACE = " \t\n\x0b\x0c\r"


def key(line: str) -> str:
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def expected(rows):
    holders = defaultdict(list)
    for doc_id, text in rows:
        for k in {key(x) for x in (text or "").split("\n")}:
            if doc_id is not None:
                holders[k].append(doc_id)
    shared = {k: max(v) for k, v in holders.items() if len(k) >= 20 and len(v) >= 3}
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if doc_id is None or shared.get(key(x), doc_id) == doc_id]
        out.append((doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out, key=str)


def made_up_rows():
    rng = random.Random(5)
    lines = [f"Shared line number {k} of the made-up test" for k in range(60)]
    lines += ["short", "", "ÄÖÜ äöü ÄÖÜ äöü ÄÖÜ", "É" * 19, "É" * 20, "a b c d e f g h i j k l", "x\ry z with a carriage return"]
    rows = []
    for doc_id in range(150):
        own = rng.choices(lines, k=rng.randrange(1, 12)) + [f"a line that only document {doc_id} has in it"]
        own = [rng.choice([x, x.upper() if x.isascii() else x, f"  {x}\t", x + "\r"]) for x in own]
        rows.append((doc_id, "\n".join(own)))
    return rows + [(200, None), (201, ""), (None, lines[0]), (3, lines[1]), (300, "\n".join([lines[2]] * 3000)), (300, lines[2])]


@pytest.mark.parametrize("bits", [1 << 12, 1 << 20])
def test_against_plain_count(spark, bits):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "doc_id long, text string, line string, n_docs int").repartition(7)
    got = drop_shared_lines(docs, filter_bits=bits)
    assert got.columns == [*docs.columns, "cleaned"]
    assert sorted(map(tuple, line_digests(got).collect()), key=str) == expected(rows)


def test_empty_table(spark):
    assert drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0
