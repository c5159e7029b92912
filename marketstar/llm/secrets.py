"""Secrets in texts: passwords, keys and tokens.

Patterns find what is written like a secret.  For other strings two character
Markov models, one of random strings and one of ordinary words, are compared:
a string that the first explains much better is a secret too.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.llm.text import bound

#: Kinds in the order in which spans at one place are listed.
ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"  # 18 characters or more
HEX = r"[0-9a-f]{16,}"
ASSIGNED_CHARS = 12

ALPHABET = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/_=-"
#: URLs, e-mail addresses and file names; each is matched as a whole and left out.
NAMED = (
    r"""(?i:https?|ftps?|wss?|file|ssh|git|s3)://[^\s<>"']++|(?<![A-Za-z0-9])www\.[^\s<>"']++"""
    r"|(?<![A-Za-z0-9+/_=.%-])[A-Za-z0-9+/_=.%-]++@[A-Za-z0-9-]++\.[A-Za-z0-9.-]++"
    r"|(?<![A-Za-z0-9+/_=.-])[A-Za-z0-9+/_=.-]++(?<=\.(?i:html?|pdf|png|jpe?g|gif|svg|webp|txt|md|csv|json|xml|ya?ml|toml|ini|log|py|js|ts|css|java|cpp|sh|sql"
    r"|zip|gz|tar|jar|exe|docx?|xlsx?|pptx?|mp[34]|parquet)\.{0,3})"
)
#: Strings that the Markov models judge; a shorter one says too little.
STRING = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
ORDINARY = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{4,19}+(?![A-Za-z0-9+/_=-])"


@dataclass(frozen=True)
class MarkovSettings:
    documents: int = 5_000  # documents that ordinary words are taken from, at most
    secrets: int = 20_000  # labelled secrets used, at most
    smoothing: float = 20.0  # weight of the single characters, in pairs
    threshold: float = 1.0  # natural log of the likelihood ratio, per character


def _matches(text: Column, pattern: str) -> Column:
    """Start, end and text of all matches, in characters from 0.

    ``split`` gives what lies between the matches, so that their lengths add up
    to the places.
    """
    none = F.array().cast("array<struct<start:int,end:int,found:string>>")

    def spans(x: Column) -> Column:
        found, between = x["found"], x["between"]

        def step(acc: Column, i: Column) -> Column:
            start = acc["at"] + F.length(F.get(between, i))
            end = start + F.length(F.get(found, i))
            span = F.struct(start.alias("start"), end.alias("end"), F.get(found, i).alias("found"))
            return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

        nothing = F.struct(F.lit(0).alias("at"), none.alias("spans"))
        return F.aggregate(F.sequence(F.lit(0), F.size(found) - 1), nothing, step, lambda acc: acc["spans"])

    parts = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"), F.split(text, pattern, -1).alias("between"))
    return F.when(text.rlike(pattern), bound(parts, spans)).otherwise(none)


def _value(found: Column) -> Column:
    return F.regexp_extract(found, ASSIGN, 1)


def _with_base_spans(rows: DataFrame) -> DataFrame:
    return (
        rows.withColumn("assign", _matches(F.col("text"), ASSIGN))
        .withColumn("assign", F.filter("assign", lambda s: F.length(_value(s["found"])) >= ASSIGNED_CHARS))
        .withColumn("access", _matches(F.col("text"), ACCESS))
        .withColumn("hex", _matches(F.col("text"), HEX))
    )


def _pairs(strings: DataFrame) -> DataFrame:
    """How often each character of the alphabet follows another."""
    place = lambda i: F.instr(F.lit(ALPHABET), F.substr("string", i, F.lit(1))) - 1
    pairs = F.transform(F.sequence(F.lit(1), F.length("string") - 1), lambda i: F.struct(place(i).alias("a"), place(i + 1).alias("b")))
    return (
        strings.where(F.length("string") > 1).select(F.explode(pairs).alias("p")).select("p.*").where("a >= 0 and b >= 0")
        .groupBy("a", "b").agg(F.count("*").alias("n"))
    )


def _ratios(secrets: DataFrame, ordinary: DataFrame, smoothing: float) -> list[float]:
    """Log-likelihood ratio of every pair of characters, row by row."""
    n = len(ALPHABET)
    models = []
    for strings in (secrets, ordinary):
        counts = [[0] * n for _ in range(n)]
        for a, b, k in _pairs(strings).collect():  # one row for each pair of the alphabet at most
            counts[a][b] = k
        # Where a pair is rare, how common its second character is decides.
        second = [sum(row[b] for row in counts) + 0.5 for b in range(n)]
        chance = [x / sum(second) for x in second]
        models.append([[math.log((k + smoothing * p) / (sum(row) + smoothing)) for k, p in zip(row, chance, strict=True)] for row in counts])
    return [r - o for row, other in zip(*models, strict=True) for r, o in zip(row, other, strict=True)]


def labelled_samples(docs: DataFrame, settings: MarkovSettings) -> tuple[DataFrame, DataFrame]:
    """Secrets that the patterns find, and the other words of some documents."""

    def drawn(rows: DataFrame, n: int) -> DataFrame:
        # Only ids are sorted; there are at most n, so small enough to broadcast.
        ids = rows.select("doc_id").where("doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(n).distinct()
        return docs.join(F.broadcast(ids), "doc_id")

    rows = drawn(docs.where(F.col("text").rlike(f"{ASSIGN}|{ACCESS}")), settings.secrets)
    spans = _with_base_spans(rows).select(F.explode(F.concat(F.transform("assign", lambda s: _value(s["found"])), F.transform("access", lambda s: s["found"]))).alias("string"))
    words = drawn(docs.where("text is not null"), settings.documents)
    plain = F.regexp_replace(F.regexp_replace("text", ASSIGN, " "), f"{ACCESS}|{HEX}", " ")
    ordinary = words.select(F.explode(F.regexp_extract_all(plain, F.lit(ORDINARY), F.lit(0))).alias("string"))
    return spans, ordinary


def find_secrets(docs: DataFrame, samples: tuple[DataFrame, DataFrame] | None = None, settings: MarkovSettings | None = None) -> DataFrame:
    """``doc_id`` and the spans of each kind for every row of ``docs``: ``assign``,
    ``access``, ``hex`` and ``random``, arrays of ``start``, ``end`` (exclusive, in
    characters) and ``found``.

    ``samples``: secrets and ordinary strings (column ``string``) to train the models
    with; by default they are drawn from ``docs``.  ``random`` holds strings that only
    the models find.  Null and empty texts have no spans.  Repeated rows and null
    ids are kept; other columns are ignored.
    """
    settings = settings or MarkovSettings()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ratios = _ratios(*(samples or labelled_samples(rows, settings)), settings.smoothing)
    table = F.split(F.lit(",".join(f"{x:.5f}" for x in ratios)), ",").cast("array<double>")
    place = lambda s, i: F.instr(F.lit(ALPHABET), F.substr(s, i, F.lit(1))) - 1

    def is_random(span: Column) -> Column:
        s = span["found"]
        steps = F.sequence(F.lit(1), F.length(s) - 1)
        total = F.aggregate(steps, F.lit(0.0), lambda sum_, i: sum_ + F.get(table, place(s, i) * len(ALPHABET) + place(s, i + 1)))
        mixed = s.rlike("[0-9]") & s.rlike("[A-Za-z]")
        return ~s.rlike("[.:@]") & mixed & (total / F.length(s) >= settings.threshold)

    apart = lambda span: ~F.exists(F.concat("assign", "access", "hex"), lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
    found = _with_base_spans(rows.withColumn("text", F.coalesce("text", F.lit(""))))
    return (
        found.withColumn("random", F.filter(_matches(F.col("text"), f"{NAMED}|{STRING}"), is_random))
        .withColumn("random", F.filter("random", apart))
        .select("doc_id", "assign", "access", "hex", "random")
    )


def _listed(*kinds: str) -> Column:
    """kind:start:end of all spans by start, then by kind, comma-joined."""

    def entries(k: int, kind: str) -> Column:
        text = lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"])
        return F.transform(kind, lambda s: F.struct(s["start"].alias("start"), F.lit(k).alias("k"), text(s).alias("entry")))

    every = F.concat(*(entries(k, kind) for k, kind in enumerate(kinds)))
    return F.array_join(F.transform(F.array_sort(every), lambda e: e["entry"]), ",")


def secret_digests(found: DataFrame) -> DataFrame:
    """Counts of the pattern kinds, SHA-256 of their list and the list of all spans."""
    return found.select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(_listed("assign", "access", "hex").cast("binary"), 256).alias("base_sha256"),
        _listed("assign", "access", "hex", "random").alias("spans"),
        F.size("random").cast("long").alias("n_random"),
    )
