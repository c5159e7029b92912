"""Language model on a probabilistic suffix tree.

The tree predicts the next byte of a text from the longest context it keeps.
Contexts have up to ``depth`` bytes.  One is kept if it occurs at least
``min_count`` times and its next-byte distribution diverges from that of the
context one byte shorter, so the tree grows with the corpus.  Distributions are
smoothed with those of the shorter context.

Frequent contexts are broadcast.  All longer forms of a rare context are rare too,
so the branch that starts at the shortest rare context is worked out in one place,
and what it changes meets the texts in a join.

Tokens are the lower-cased words of a text and one end.  For comparison, each
text also gets the score of smoothed token frequencies.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketstar.llm.text import utf8, written

END = b"\n"
#: Bytes of text that a task works on at a time, and rows it gathers before sending them on.
_SLICE, _GATHERED = 1 << 21, 1 << 22


@dataclass(frozen=True)
class TreeSettings:
    depth: int = 5
    min_count: int = 2
    divergence: float = 3.0  # nats over all occurrences of a context
    prior: float = 5.0  # weight of the shorter context, in occurrences


def _stream(texts: list[list[bytes]], depth: int) -> np.ndarray:
    """The words of each text, a space after each, and an end; before each text
    as many ends as a context has bytes."""
    pad = END * depth
    return np.frombuffer(b"".join([x for own in texts for x in (pad, b" ".join([*own, END]))]), np.uint8)


def _codes(stream: np.ndarray, depth: int) -> Iterator[np.ndarray]:
    """Every byte after the first ``depth`` with its context, some at a time.

    Byte k of a code, from the lowest, is what stands k places before the byte
    that the code predicts.
    """
    for start in range(depth, len(stream), _SLICE):
        stop = min(start + _SLICE, len(stream))
        codes = stream[start:stop].astype(np.int64)
        for k in range(1, depth + 1):
            codes |= stream[start - k : stop - k].astype(np.int64) << (8 * k)
        yield codes


def _grouped(texts: Iterator[bytes]) -> Iterator[list[list[bytes]]]:
    """Texts as lower-cased words, about a slice of text at a time."""
    own, size = [], 0
    for text in texts:
        own.append(text.lower().split())
        size += len(text)
        if size >= _SLICE:
            yield own
            own, size = [], 0
    if own:
        yield own


def count_contexts(texts: DataFrame, depth: int) -> DataFrame:
    """``code`` and ``n``: how often each byte follows each context of full depth."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for own in _grouped(t for batch in batches for t in utf8(batch.column(0))):
            for more in _codes(_stream(own, depth), depth):
                found, n = np.unique(more[more & 0xFFFF != 0x0A0A], return_counts=True)
                codes, at = np.unique(np.concatenate([codes, found]), return_inverse=True)
                counts = np.bincount(at, np.concatenate([counts, n]), len(codes)).astype(np.int64)
            if len(codes) >= _GATHERED:
                yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], ["code", "n"])
                codes, counts = codes[:0], counts[:0]
        yield pa.RecordBatch.from_arrays([pa.array(codes), pa.array(counts)], ["code", "n"])

    return texts.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def count_tokens(texts: DataFrame) -> DataFrame:
    """``word`` (UTF-8; a line feed stands for the end of a text) and ``n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            rows = pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])
            seen.clear()
            return rows

        for own in _grouped(t for batch in batches for t in utf8(batch.column(0))):
            seen.update(chain.from_iterable(own))
            seen[END] += len(own)
            if len(seen) >= _GATHERED // 8:
                yield flush()
        yield flush()

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


class _Table:
    """Keys with a value each, looked up many at a time."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.bits = max(4, int(2 * len(keys)).bit_length())
        self.keys, self.values = np.full(1 << self.bits, -1, np.int64), np.zeros(1 << self.bits, np.float32)
        self.steps, at = 0, self._home(keys)
        while len(keys):  # each round seats one key in each free place asked for
            free = np.flatnonzero(self.keys[at] == -1)
            self.keys[at[free]] = keys[free]
            seated = self.keys[at] == keys
            self.values[at[seated]] = values[seated]
            keys, values, at = keys[~seated], values[~seated], (at[~seated] + 1) & (len(self.keys) - 1)
            self.steps += 1

    def _home(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values (0 where a key is missing) and whether each key is there."""
        at = self._home(keys)
        there = self.keys[at]
        hit = there == keys
        values = np.where(hit, self.values[at], np.float32(0))
        open_ = np.flatnonzero(~hit & (there != -1))
        for _ in range(self.steps - 1):
            if not len(open_):
                break
            at = (self._home(keys[open_]) + _ + 1) & (len(self.keys) - 1)
            there = self.keys[at]
            found = there == keys[open_]
            values[open_[found]], hit[open_[found]] = self.values[at[found]], True
            open_ = open_[~found & (there != -1)]
        return values, hit


def _mask(n_bytes: int) -> int:
    return (1 << (8 * n_bytes)) - 1


@dataclass
class SuffixTree:
    """log10 probabilities of next bytes by depth of the context, for frequent contexts."""

    settings: TreeSettings
    single: np.ndarray  # by next byte, without context
    next: list[_Table] = field(default_factory=list)  # by context and next byte
    shorter: list[_Table] = field(default_factory=list)  # weight of the shorter context, by context; 0 if not kept

    @classmethod
    def learn(cls, counts: DataFrame, settings: TreeSettings, common_share: float) -> SuffixTree:
        """Build the tree from ``count_contexts``; it collects only contexts that make up
        ``common_share`` of the corpus, at most 1 / common_share for each depth."""
        depth = settings.depth
        total = counts.agg(F.sum("n")).first()[0] or 0
        single = np.zeros(256)
        for row in counts.groupBy(F.col("code").bitwiseAND(255).alias("next")).agg(F.sum("n").alias("n")).collect():
            single[row.next] = row.n
        chance = (single + 0.5) / (single.sum() + 128)
        tree = cls(settings, np.log10(chance))
        levels = F.explode(F.array(*(F.struct(F.lit(d).alias("depth"), F.col("code").bitwiseAND(_mask(d + 1)).alias("code")) for d in range(1, depth + 1))))
        grams = counts.select(levels.alias("x"), "n").groupBy("x.depth", "x.code").agg(F.sum("n").alias("n"))
        frequent = (
            grams.groupBy("depth", F.shiftright("code", 8).alias("context"))
            .agg(F.sum("n").alias("n"), F.collect_list(F.struct("code", "n")).alias("after"))
            .where(F.col("n") >= max(settings.min_count, common_share * total))
            .select("depth", F.inline("after"))
            .toArrow()
        )
        level, codes, counted = (frequent.column(c).to_numpy() for c in ("depth", "code", "n"))
        # Chances by context and next byte of the level above, in sorted order.
        above_codes, above = np.arange(256), chance
        held = []  # per depth: contexts, totals, whether kept, codes, chances
        for d in range(1, depth + 1):
            own = np.flatnonzero(level == d)
            own = own[np.argsort(codes[own])]
            own_codes, n = codes[own], counted[own].astype(float)
            contexts, first, size = np.unique(own_codes >> 8, return_index=True, return_counts=True)
            totals = np.add.reduceat(n, first) if len(first) else np.zeros(0)
            at = np.minimum(np.searchsorted(above_codes, own_codes & _mask(d)), len(above_codes) - 1)
            prior = above[at]
            of = np.repeat(np.arange(len(contexts)), size)
            gain = n * np.log(n / totals[of] / prior)
            kept = (np.add.reduceat(gain, first) if len(first) else totals) >= settings.divergence
            chances = (n + settings.prior * prior) / (totals[of] + settings.prior)
            # A context that is not kept predicts like the shorter one.
            chances = np.where(kept[of], chances, prior)
            held.append((contexts, totals, kept, own_codes, chances, of))
            above_codes, above = own_codes, chances
            if not len(own_codes):
                above_codes, above = np.zeros(1, np.int64), np.ones(1)
        for contexts, totals, kept, own_codes, chances, of in held:
            stay = kept[of]
            tree.next.append(_Table(own_codes[stay], np.log10(chances[stay])))
            tree.shorter.append(_Table(contexts, np.where(kept, np.log10(settings.prior / (totals + settings.prior)), 0)))
        return tree

    def score(self, texts: list[list[bytes]]) -> tuple[np.ndarray, pa.Array]:
        """log10 probability of each text, and the codes in it whose context is rare."""
        depth = self.settings.depth
        stream = _stream(texts, depth)
        sizes = np.fromiter((sum(map(len, own)) + len(own) + 1 for own in texts), np.int64, len(texts)) + depth
        starts = np.cumsum(sizes) - sizes
        scores, places, rare = np.zeros(len(stream)), [], []
        at = depth
        for codes in _codes(stream, depth):
            scores[at : at + len(codes)], left = self.log_chances(codes)
            places.append(left + at)
            rare.append(codes[left])
            at += len(codes)
        scores[(starts[:, None] + np.arange(depth)).ravel()] = 0  # the ends before each text
        places, rare = np.concatenate(places), np.concatenate(rare)
        of = np.searchsorted(starts, places, "right") - 1
        inside = places - starts[of] >= depth
        of, rare = of[inside], rare[inside]
        order = np.lexsort((rare, of))
        of, rare = of[order], rare[order]
        first = np.flatnonzero(np.concatenate([[True], (of[1:] != of[:-1]) | (rare[1:] != rare[:-1])])[: len(of)])
        times = np.diff(np.append(first, len(of)))
        offsets = np.searchsorted(of[first], np.arange(len(texts) + 1))
        found = pa.StructArray.from_arrays([pa.array(rare[first]), pa.array(times, pa.int64())], fields=list(_RARE))
        return np.add.reduceat(scores, starts), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), found)

    def log_chances(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """log10 probabilities by the frequent contexts, and where the full context is rare."""
        depth = self.settings.depth
        scores = np.zeros(len(codes))
        left = rare = np.arange(len(codes))
        for d in range(depth, 0, -1):
            own = codes[left] & _mask(d + 1)
            found, hit = self.next[d - 1].find(own)
            scores[left] += found
            left, own = left[~hit], own[~hit]
            weights, frequent = self.shorter[d - 1].find(own >> 8)
            scores[left] += weights
            if d == depth:
                rare = left[~frequent]
        scores[left] += self.single[codes[left] & 255]
        return scores, rare

    def branches(self, codes: np.ndarray) -> np.ndarray:
        """The shortest rare context of each code, with its depth in the top byte; 0 if none is rare."""
        branch = np.zeros(len(codes), np.int64)
        for d in range(self.settings.depth, 0, -1):
            context = (codes & _mask(d + 1)) >> 8
            branch = np.where(self.shorter[d - 1].find(context)[1], branch, context | d << 56)
        return branch

    def changes(self, branches: np.ndarray, codes: np.ndarray, counted: np.ndarray) -> np.ndarray:
        """What the rare contexts add to the log10 probability of each code, given all
        counted codes of the branches."""
        before = self.log_chances(codes)[0]
        chances = 10**before
        for d in range(1, self.settings.depth + 1):
            own = np.flatnonzero(branches >> 56 <= d)
            if not len(own):
                continue
            grams, first, of_gram = np.unique(codes[own] & _mask(d + 1), return_index=True, return_inverse=True)
            n, prior = np.bincount(of_gram, counted[own]), chances[own][first]
            _, of = np.unique(grams >> 8, return_inverse=True)
            totals = np.bincount(of, n)
            gain = np.bincount(of, n * np.log(np.maximum(n, 1) / np.maximum(totals[of], 1) / prior))
            kept = (totals >= self.settings.min_count) & (gain >= self.settings.divergence)
            smoothed = (n + self.settings.prior * prior) / (totals[of] + self.settings.prior)
            chances[own] = np.where(kept[of], smoothed, prior)[of_gram]
        return np.log10(chances) - before


_RARE = pa.struct([("code", pa.int64()), ("times", pa.int64())])
_SCORED = pa.schema([
    ("doc_id", pa.int64()), ("text_key", pa.int64()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()),
    ("score", pa.float64()), ("others", pa.list_(pa.binary())),
    ("rare", pa.list_(_RARE)),
])


def _score_common(shared: Broadcast):
    """Scores of each text as if only the common words and contexts had been seen in
    training, and its ``others`` and ``rare``, the words and codes that may have been."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, common, unseen = shared.value
        for batch in batches:
            ids, texts = iter(batch.column(0).to_pylist()), utf8(batch.column(1))
            keys = map(xxhash.xxh3_64_intdigest, texts)
            for own in _grouped(iter(texts)):
                rows = []
                scores, rare = tree.score(own)
                for words, score in zip(own, scores.tolist(), strict=True):
                    words.append(END)
                    known = [common[w] for w in words if w in common]
                    others = [w for w in words if w not in common] if len(known) < len(words) else []
                    rows.append((next(ids), next(keys) >> 1, len(words), len(known), sum(known) + unseen * len(others), score, others))
                columns = [pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), _SCORED, strict=False)]
                yield pa.RecordBatch.from_arrays([*columns, rare], schema=_SCORED)

    return score


def _rare_changes(counts: DataFrame, asked: DataFrame, shared: Broadcast) -> DataFrame:
    """``code`` and ``change``: what rare contexts add to the log10 probability of the
    codes in ``asked``, where they do."""

    def branch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            branches = shared.value[0].branches(batch.column("code").to_numpy())
            rows = pa.RecordBatch.from_arrays([pa.array(branches), *batch.columns], ["branch", *batch.schema.names])
            yield rows.filter(pa.array(branches != 0))

    def change(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def solved(rows: list[np.ndarray]) -> pa.RecordBatch:
            branches, codes, n, wanted = rows
            changes = shared.value[0].changes(branches, codes, n)
            use = (wanted > 0) & (np.abs(changes) > 1e-12)
            return pa.RecordBatch.from_arrays([pa.array(codes[use]), pa.array(changes[use])], ["code", "change"])

        held, size = [], 0
        for batch in batches:
            held.append([c.to_numpy() for c in batch.columns])
            size += batch.num_rows
            if size >= _GATHERED // 8:  # whole branches only; the last one may go on
                rows = [np.concatenate(c) for c in zip(*held, strict=True)]
                cut = np.searchsorted(rows[0], rows[0][-1])
                if cut:
                    yield solved([c[:cut] for c in rows])
                held, size = [[c[cut:] for c in rows]], 0
        if held:
            yield solved([np.concatenate(c) for c in zip(*held, strict=True)])

    both = counts.withColumn("asked", F.lit(0)).unionByName(asked.select("code", F.lit(0).cast("long").alias("n"), F.lit(1).alias("asked")))
    codes = both.groupBy("code").agg(F.sum("n").alias("n"), F.max("asked").cast("long").alias("asked"))
    placed = codes.mapInArrow(branch, "branch long, code long, n long, asked long")
    return placed.repartition("branch").sortWithinPartitions("branch").mapInArrow(change, "code long, change double")


def score_texts(docs: DataFrame, training: Column, settings: TreeSettings | None = None, common_share: float = 1e-6) -> DataFrame:
    """Learn from the rows of ``docs`` where ``training`` holds and score all rows.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` and ``score``: log10 probabilities of the
    text by smoothed token frequencies and by the suffix tree.  A null text
    counts as empty and has one token, its end.  Rows that repeat both id and
    text give one row.  Without any training text, all tokens are unknown.

    Words and contexts that make up ``common_share`` of the corpus or more, at most
    1 / common_share of them, are broadcast; the others meet their counts in a
    join.  The share does not change the result.
    """
    settings = settings or TreeSettings()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", training.alias("training"))
    corpus = rows.where("training")
    counts = written(count_tokens(corpus))
    n_all, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    total = n_all + 0.5 * (distinct + 1)
    is_common = F.col("n") >= common_share * n_all
    words = counts.where(is_common).select("word", F.log10((F.col("n") + 0.5) / total)).toArrow()
    common = dict(zip(*(c.to_pylist() for c in words.columns), strict=True))
    contexts = written(count_contexts(corpus, settings.depth))
    tree = SuffixTree.learn(contexts, settings, common_share)
    shared = docs.sparkSession.sparkContext.broadcast((tree, common, math.log10(0.5 / total)))

    scored = written(
        rows.select("doc_id", "text")
        .mapInArrow(
            _score_common(shared),
            "doc_id long, text_key long, n_tokens long, n_known long, base_score double, score double, others array<binary>, "
            "rare array<struct<code:long,times:long>>",
        )
    )
    one = scored.drop("others", "rare")
    others = scored.select("doc_id", "text_key", F.explode("others").alias("word"))
    seen = others.join(counts.where(~is_common), "word").select(
        "doc_id", "text_key", F.lit(0).cast("long").alias("n_tokens"), F.lit(1).cast("long").alias("n_known"),
        F.log10((F.col("n") + 0.5) / 0.5).alias("base_score"), F.lit(0.0).alias("score"),
    )
    rare = scored.select("doc_id", "text_key", F.inline("rare"))
    changed = rare.join(_rare_changes(contexts, rare, shared), "code").select(
        "doc_id", "text_key", *(F.lit(0).cast("long").alias(c) for c in ("n_tokens", "n_known")),
        F.lit(0.0).alias("base_score"), (F.col("times") * F.col("change")).alias("score"),
    )
    # Copies of a row have been added up with it.
    sums = (F.sum(c).alias(c) for c in ("copies", "n_tokens", "n_known", "base_score", "score"))
    summed = one.withColumn("copies", F.lit(1)).unionByName(seen.unionByName(changed).withColumn("copies", F.lit(0))).groupBy("doc_id", "text_key").agg(*sums)
    shares = ((F.col(c) / F.col("copies")).cast(kind).alias(c) for c, kind in (("n_tokens", "long"), ("n_known", "long"), ("base_score", "double"), ("score", "double")))
    return summed.select("doc_id", *shares).withColumn("train_tokens", F.lit(n_all).cast("long"))
