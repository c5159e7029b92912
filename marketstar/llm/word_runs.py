"""Periodic runs of words: stretches in which the same words come again and again.

Runs are found on a grammar of the texts.  Re-Pair replaces frequent pairs of
neighbouring symbols by new ones, until every stretch is a tree of pairs.  A run
that fits into a symbol but not into one of its halves crosses the boundary of the
halves; so it is enough to compare words around one boundary for each symbol,
however often the symbol occurs.  The runs of a symbol are then carried to all
places that it stands for, and what is cut off there by the symbol's ends is part
of a longer run found further up the tree.

Words that belong to no repeated sequence of ``_SEED`` words can't be part of a run
and break the text into stretches, which leaves little of most texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketstar.llm.text import utf8

#: A run has at least this many words, and at least two periods.
SHORTEST = 12
#: A run of 12 words and more repeats some sequence of this many words.
_SEED = SHORTEST // 2
#: Bytes of text whose stretches share a grammar; a longer text has one of its own.
_SLICE = 1 << 22
#: Sequences of up to two to this power of words are told apart by number.
_LEVELS = 10
_U = np.uint64
_FACTOR = _U(0x9E3779B97F4A7C15)

_COLUMNS = "doc_id long, n_runs long, start long, length long, period long, exponent_milli long, starts array<long>, lengths array<long>, periods array<long>, collapsed string"


def _word_numbers(texts: list[list[bytes]]) -> np.ndarray:
    """Equal words get equal numbers."""
    words = pa.array(chain.from_iterable(texts), pa.large_binary())
    return words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)


def _repeated(words: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Which words are in a sequence of ``_SEED`` words that its text has twice."""
    covered = np.zeros(len(words), bool)
    n = len(words) - _SEED + 1
    if n < 2:
        return covered
    key = doc[:n].astype(_U)
    for k in range(_SEED):
        key = (key ^ (key >> _U(29))) * _FACTOR + words[k : k + n].astype(_U)
    key = (key ^ (key >> _U(32))) * _FACTOR
    whole = np.flatnonzero(doc[:n] == doc[_SEED - 1 :])
    order = whole[np.argsort(key[whole], kind="stable")]
    same = key[order[1:]] == key[order[:-1]]
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    for k in range(_SEED):
        covered[k : k + n] |= twice
    return covered


class _Sequences:
    """Numbers of all sequences of 1, 2, 4 ... words, to see how far two places agree."""

    def __init__(self, words: np.ndarray) -> None:
        self.numbers = [words.astype(np.int32)]
        while len(self.numbers) <= _LEVELS and 1 << len(self.numbers) <= len(words):
            last, half = self.numbers[-1].astype(np.int64), 1 << len(self.numbers) - 1
            pairs = last[:-half] * (int(last.max()) + 1) + last[half:]
            self.numbers.append(np.unique(pairs, return_inverse=True)[1].astype(np.int32))

    def agree(self, a: np.ndarray, b: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
        """How many words from ``a`` and ``b`` on are the same, ``room`` at most; with
        ``step`` -1 the words before them, backwards."""
        found = np.zeros(len(a), np.int64)
        for level in range(len(self.numbers) - 1, -1, -1):
            numbers, size = self.numbers[level], 1 << level
            open_ = np.flatnonzero(found + size <= room)
            while len(open_):
                at = found[open_] if step > 0 else -found[open_] - size
                open_ = open_[numbers[a[open_] + at] == numbers[b[open_] + at]]
                found[open_] += size
                # Only the longest sequences may fit more than once.
                open_ = open_[found[open_] + size <= room[open_]] if level == len(self.numbers) - 1 else open_[:0]
        return found


def _chosen(count: np.ndarray, pair: np.ndarray, joined: np.ndarray) -> np.ndarray:
    """The pairs to replace now: those that no more frequent pair overlaps.

    ``joined`` tells which pairs lie within a stretch.  In a row of equal pairs, as in
    a repeated word, every other one is taken.
    """
    rank = np.where(joined, count * (int(pair.max()) + 1) + pair, -1)
    padded = np.concatenate([[-1], rank, [-1]])
    before, after = padded[:-2], padded[2:]
    new_row = before != rank
    first = np.maximum.accumulate(np.where(new_row, np.arange(len(rank)), 0))
    row = np.cumsum(new_row) - 1
    starts = np.flatnonzero(new_row)
    left = before[starts] < rank[starts]
    ends = np.append(starts[1:], len(rank)) - 1
    right = after[ends] < rank[ends]
    top = left & right
    return joined & top[row] & ((np.arange(len(rank)) - first) % 2 == 0)


def _grammar(words: np.ndarray, stretch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Re-Pair of all stretches: ``rules`` (start, boundary and end of one place of each
    symbol) and ``places`` (number of the rule and start, for every place)."""
    symbols, start, end = words.copy(), np.arange(len(words)), np.arange(1, len(words) + 1)
    rules, places, n_rules = [np.zeros((0, 3), np.int64)], [np.zeros((0, 2), np.int64)], 0
    fresh = int(words.max()) + 1 if len(words) else 0
    while True:
        joined = stretch[start[1:]] == stretch[start[:-1]]
        if not joined.any():
            return np.concatenate(rules), np.concatenate(places)
        pairs = symbols[:-1] * fresh + symbols[1:]
        _, pair, count = np.unique(np.where(joined, pairs, -1), return_inverse=True, return_counts=True)
        count = count[pair]
        if (count[joined] > 1).any():
            taken = np.flatnonzero(_chosen(count, pair, joined & (count > 1)))
        else:  # nothing repeats: what is left of each stretch is halved again and again
            taken = np.flatnonzero(_halves(joined))
        _, one, rule = np.unique(pair[taken], return_index=True, return_inverse=True)
        at = taken[one]
        rules.append(np.stack([start[at], end[at], end[at + 1]], axis=1))
        places.append(np.stack([rule + n_rules, start[taken]], axis=1))
        symbols[taken] = fresh + rule
        end[taken] = end[taken + 1]
        left = np.ones(len(symbols), bool)
        left[taken + 1] = False
        symbols, start, end = symbols[left], start[left], end[left]
        n_rules += len(one)
        fresh += len(one)


def _halves(joined: np.ndarray) -> np.ndarray:
    """Every other pair of each stretch, from its first."""
    new_row = np.concatenate([[True], ~joined[:-1]])
    first = np.maximum.accumulate(np.where(new_row, np.arange(len(joined)), 0))
    return joined & ((np.arange(len(joined)) - first) % 2 == 0)


def _boundary_runs(rules: np.ndarray, sequences: _Sequences) -> tuple[np.ndarray, np.ndarray]:
    """Number of the rule, and start (from the rule's), length and period of the runs
    that cross each rule's boundary, as far as they lie within the rule."""
    found_rules, found = [np.zeros(0, np.int64)], [np.zeros((0, 3), np.int64)]
    seeds = sequences.numbers[1]
    long_enough = np.flatnonzero(rules[:, 2] - rules[:, 0] >= SHORTEST)
    # So many rules at a time that their comparisons fit into memory; each makes one for each of its words.
    total = np.cumsum(rules[long_enough, 2] - rules[long_enough, 0])
    for part in np.split(long_enough, np.flatnonzero(np.diff(total // _SLICE)) + 1):
        start, middle, end = rules[part].T
        for before in (False, True):
            room = middle - start if before else end - middle
            rule = np.repeat(np.arange(len(part)), room)
            period = np.arange(len(rule)) - np.repeat(np.cumsum(room) - room, room) + 1
            # A period links the words around the boundary with those one period further
            # on, or further back.
            a = middle[rule] - period * before
            b = a + period
            # Six words in a row agree, so that two do on one side of the boundary.
            last = len(seeds) - 1
            hit = (seeds[np.minimum(a, last)] == seeds[np.minimum(b, last)]) | (seeds[np.maximum(a - 2, 0)] == seeds[np.maximum(b - 2, 0)])
            rule, period, a, b = rule[hit], period[hit], a[hit], b[hit]
            ahead = sequences.agree(a, b, end[rule] - b, 1)
            back = sequences.agree(a, b, a - start[rule], -1)
            run = (ahead + back >= period) & (ahead + back + period >= SHORTEST)
            found_rules.append(part[rule[run]])
            found.append(np.stack([a - back - start[rule], ahead + back + period, period], axis=1)[run])
    return np.concatenate(found_rules), np.concatenate(found)


def _maximal(runs: np.ndarray) -> np.ndarray:
    """Of runs (start, length, period), those that are no part of another one with the
    same period, each with its smallest period; by start, then period."""
    runs = runs[np.lexsort([-runs[:, 1], runs[:, 0], runs[:, 2]])]
    end = runs[:, 0] + runs[:, 1]
    reach = int(end.max(initial=0)) + 1
    furthest = np.maximum.accumulate(runs[:, 2] * reach + end)
    outside = np.concatenate([[True], furthest[1:] > furthest[:-1]])[: len(runs)]
    runs = runs[outside]
    runs = runs[np.lexsort([runs[:, 2], runs[:, 1], runs[:, 0]])]
    first = np.concatenate([[True], (runs[1:, :2] != runs[:-1, :2]).any(axis=1)])[: len(runs)]
    runs = runs[first]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def find_runs(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Runs (start, length, period) of all texts, each a list of words, and the number
    of the text that each run is in; starts count from the text's first word."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    doc, offset = np.repeat(np.arange(len(texts)), lengths), np.cumsum(lengths) - lengths
    words = _word_numbers(texts)
    kept = np.flatnonzero(_repeated(words, doc))
    if not len(kept):
        return np.zeros((0, 3), np.int64), np.zeros(0, np.int64)
    words, doc = words[kept], doc[kept]
    stretch = np.cumsum(np.concatenate([[0], (np.diff(kept) > 1) | (np.diff(doc) > 0)]))
    rules, places = _grammar(words, stretch)
    rule, runs = _boundary_runs(rules, _Sequences(words))
    # Every place of a rule gets the rule's runs.
    places = places[np.argsort(places[:, 0], kind="stable")]
    first, after = np.searchsorted(places[:, 0], rule), np.searchsorted(places[:, 0], rule, "right")
    times = after - first
    which = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times) + np.repeat(first, times)
    runs = np.repeat(runs, times, axis=0)
    runs[:, 0] += places[which, 1]
    runs = _maximal(runs)
    of_text = doc[runs[:, 0]]
    runs[:, 0] = kept[runs[:, 0]] - offset[of_text]
    return runs, of_text


def _collapsed(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words without what repeats the first period of a run."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join(words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist())


def _sliced(texts: list[bytes]) -> Iterator[list[bytes]]:
    start = 0
    while start < len(texts):
        stop, held = start, 0
        while stop < len(texts) and held < _SLICE:
            held += len(texts[stop])
            stop += 1
        yield texts[start:stop]
        start = stop


def _runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for part in _sliced(utf8(batch.column(1))):
            texts = [t.split() for t in part]
            runs, of_text = find_runs(texts)
            cuts = np.searchsorted(of_text, np.arange(len(texts) + 1))
            longest, collapsed = [], []
            for k, words in enumerate(texts):
                own = runs[cuts[k] : cuts[k + 1]]
                best = own[np.argmax(own[:, 1])].tolist() if len(own) else None  # the first of the longest
                longest.append(best and (*best, 1000 * best[1] // best[2]))
                collapsed.append(_collapsed(words, own))
            offsets = pa.array(cuts, pa.int32())
            columns = [batch.column(0).slice(done, len(part)), pa.array(np.diff(cuts), pa.int64())]
            columns += [pa.array([x and x[k] for x in longest], pa.int64()) for k in range(4)]
            columns += [pa.ListArray.from_arrays(offsets, pa.array(runs[:, k], pa.int64())) for k in range(3)]
            columns.append(pa.array(collapsed, pa.binary()).cast(pa.string()))
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _COLUMNS.split(", ")])
            done += len(part)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text of ``docs`` (``doc_id``, ``text``), and the text
    without its repetitions.

    A run is a stretch of at least ``SHORTEST`` words and two periods in which every
    word equals the one a period before it, and which no neighbouring word continues;
    its period is the smallest possible.  ``starts`` (word numbers from 0), ``lengths``
    and ``periods`` list a text's runs by start, then period.  ``start``, ``length``,
    ``period`` and ``exponent_milli`` (thousandths of periods) describe the longest,
    the first of several; they are null if there is none.  ``collapsed`` keeps each
    run's first period, words joined by one space.

    One row for each row, also for repeated ones and rows without an id.  A null or
    empty text has no words.  Long texts are read whole; memory grows with the
    longest.  Other columns are ignored.
    """
    return docs.selectExpr("CAST(doc_id AS long) doc_id", "text").mapInArrow(_runs_of, _COLUMNS)


def run_digests(found: DataFrame) -> DataFrame:
    """What :func:`collapse_runs` returns with SHA-256 digests in place of lists and
    text: ``runs_sha256`` of a line ``start,length,period`` for each run, and
    ``collapsed_sha256``."""
    lines = "concat_ws('', transform(arrays_zip(starts, lengths, periods), r -> concat(r.starts, ',', r.lengths, ',', r.periods, '\\n')))"
    return found.selectExpr("doc_id", "n_runs", "start", "length", "period", "exponent_milli", f"sha2({lines}, 256) runs_sha256", "sha2(collapsed, 256) collapsed_sha256")
