"""How quality filters interact when they run one after another.

What a filter seems to remove depends on the filters before it.  The audit counts it
for every possible order: documents are summed up by the set of filters that they
fail, at most a few dozen cells for each part of the corpus, and a recursive
query extends the orders filter by filter over these cells alone.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketstar.llm.text import utf8, written

#: The filters, each a letter and a bit: too short, too repetitive, too many capitals, table characters, copy of an earlier text.
FILTERS = "ABCDE"
FEWEST_WORDS, LEAST_DISTINCT_PERCENT, MOST_CAPITALS_PERCENT = 200, 50, 3
_COPY = 1 << FILTERS.index("E")
_CAPITALS, _TABLE_CHARACTERS, _CONTINUATION = bytes(range(0x41, 0x5B)), b"#$%&*|", bytes(range(0x80, 0xC0))

#: The audit of ``documents`` and ``labels`` counted document by document, for DuckDB.
AUDIT_SQL = Path(__file__).with_name("filter_audit.sql").read_text()


def _own_failures(text: bytes) -> int:
    """Bits of the filters that a text fails by itself."""
    words = text.split()
    return (
        (len(words) < FEWEST_WORDS)
        | (100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words)) << 1
        | (100 * (len(text) - len(text.translate(None, _CAPITALS))) > MOST_CAPITALS_PERCENT * len(text.translate(None, _CONTINUATION))) << 2
        | (len(text.translate(None, _TABLE_CHARACTERS)) < len(text)) << 3
    )


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = utf8(batch.column(2))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(map(_own_failures, texts), pa.int32()), pa.array((hashlib.sha256(t).digest() for t in texts), pa.binary())],
            ["doc_id", "part", "failed", "digest"],
        )


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``failed`` (bits of :data:`FILTERS`) and the numbers of documents ``n``,
    ``good`` and ``toxic``.

    Only a digest of each text is shuffled.  Copies are summed up by language and
    label before they meet, so a text on a third of all rows is no hot key.
    """
    judged = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), "text").mapInArrow(_judged, "doc_id long, part string, failed int, digest binary")
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    known = judged.join(marks, "doc_id", "left").withColumns({c: F.coalesce(c, F.lit(False)) for c in ("good", "toxic")})
    alike = known.groupBy("digest", "part", "failed", "good", "toxic").agg(F.count("*").alias("n"), F.min("doc_id").alias("first"))
    # One row for each language and label of a text at most.
    earliest = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("first").asc_nulls_last(), "part", "good", "toxic")) == 1
    original = F.col("original")
    split = alike.withColumn("original", earliest.cast("long")).select("part", "good", "toxic", F.inline(F.array(
        F.struct(F.col("failed").alias("failed"), original.alias("n")),
        F.struct(F.col("failed").bitwiseOR(F.lit(_COPY)).alias("failed"), (F.col("n") - original).alias("n")),
    )))
    counted = lambda c: F.sum(F.when(F.col(c), F.col("n")).otherwise(0)).alias(c)
    return split.groupBy("part", "failed").agg(F.sum("n").alias("n"), counted("good"), counted("toxic"))


def _total(what: str, where: str) -> str:
    return f"aggregate(c.cells, 0L, (total, x) -> total + IF({where}, x.{what}, 0L))"


def _orders_sql(filters: str) -> str:
    letters = ", ".join(f"struct('{letter}' AS letter, {1 << k} AS bit)" for k, letter in enumerate(filters))
    fails, stays = "x.failed & f.bit > 0", "x.failed & s.applied = 0"
    return f"""
    WITH RECURSIVE steps(part, filter_order, applied, path) AS (
      SELECT part, '', 0, CAST(array() AS array<struct<step int, filter string, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long>>)
      FROM {{cells}}
      UNION ALL
      SELECT s.part, concat(s.filter_order, f.letter), s.applied | f.bit, array_append(s.path, struct(
          length(s.filter_order) + 1 AS step,
          f.letter AS filter,
          {_total("n", "x.failed & (s.applied | f.bit) = 0")} AS kept,
          {_total("n", f"{fails} AND {stays}")} AS removed,
          {_total("n", f"{fails} AND NOT ({stays})")} AS redundant,
          {_total("n", "x.failed = f.bit")} AS unique_fails,
          {_total("good", f"{fails} AND {stays}")} AS good_lost,
          {_total("toxic", f"{fails} AND {stays}")} AS toxic_lost))
      FROM steps s JOIN {{cells}} c ON s.part = c.part
      LATERAL VIEW inline(filter(array({letters}), x -> x.bit & s.applied = 0)) f
    )
    SELECT part, filter_order, inline(path) FROM steps WHERE length(filter_order) = {len(filters)} LIMIT ALL"""


def audit_orders(cells: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What every filter does at every step of every order of ``filters``.

    ``cells`` as :func:`failure_cells` returns them.  A row for each part, order and
    step: documents ``kept`` after the step and ``removed`` by it; ``redundant`` ones
    fail its filter but are gone already; ``unique_fails`` fail no other filter;
    ``good_lost`` and ``toxic_lost`` are labelled ones among the removed.
    ``shapley`` sums up what the step's filter removes over all orders.
    """
    # Written, as every level of the recursion reads it again.
    by_part = written(cells.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells")))
    steps = cells.sparkSession.sql(_orders_sql(filters), cells=by_part)
    everywhere = Window.partitionBy("part", "filter")
    return steps.withColumn("shapley", F.sum("removed").over(everywhere)).drop("filter")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of five filters over ``docs`` (``doc_id``, ``text``, ``lang``) and
    ``labels`` (``doc_id``, ``quality``, ``toxic``), by language.

    A null text is empty, a null language the empty one.  Of equal texts, the one with
    the smallest ``doc_id`` is no copy; rows without an id come last, and of rows
    repeated under one id a single one stays.  Labels that a document has
    several times count if any row sets them.  An empty table gives no rows.  Other
    columns are ignored.
    """
    return audit_orders(failure_cells(docs, labels))
