"""Exact n-gram Jaccard join of whole texts, down to groups of linked documents.

Similar sets must share something in their prefixes, the first tokens in an
order that all documents have in common: tokens that few documents hold come
first, as far as the tasks that count them can tell.  A rare token is a signature on its own; frequent ones, which copies and
common passages are full of, only count as pairs within small token classes,
for which the prefix is extended.  Documents that share a signature are
candidates, and comparing their whole sets decides.

Groups of copies never become all their pairs.  Equal sets are one node.  Each
signature's documents are first compared with one of them, the hub: the one with the
fewest tokens of its own, which is the text that the others were made from, if it is
there.  Later a document only meets those that are still in another component, and
only if sketches of both sets leave room for the similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from marketstar.llm.components import connected_components
from marketstar.llm.seen_again import SeenAgain, seen_again
from marketstar.llm.text import Tables, slices, utf8, written

#: Bits of the table that tells frequent tokens; tokens that share a bit share a class.
CLASS_BITS = 1 << 24
#: Bytes of text that are hashed at a time, and tokens gathered before they are counted.
_SLICE, _GATHERED = 1 << 18, 1 << 21
#: Bits of the sketch that bounds the difference of two sets.
_SKETCH = 1024
#: Sizes of 16 shingles and more use pairs; classes hold about four tokens of a prefix.
_PAIRS_FROM, _CLASS_SHARE = 4, 20
_U = np.uint64


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _U(32))) * _U(0xD6E8FEB86659FD93)
    return x ^ (x >> _U(32))


class _Powers:
    """Powers of an odd number and of its inverse, modulo 2 to the 64th."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(self.up):
            self.up, self.down = (np.multiply.accumulate(np.concatenate([[_U(1)], np.full(n - 1, x, np.uint64)])) for x in (_STEP, _BACK))
        return self.up, self.down


_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_POWERS = _Powers()
_BYTES = np.arange(256)
_IS_SPACE = (_BYTES == 0x20) | (_BYTES >= 0x09) & (_BYTES <= 0x0D)
_LOWERED = np.where((_BYTES >= 0x41) & (_BYTES <= 0x5A), _BYTES + 0x20, _BYTES).astype(np.uint64) + _U(1)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all lower-cased words of the texts, and the number of words of each.

    A word's hash is a polynomial of its bytes; differences of running sums
    give those of all words at once.
    """
    raw = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    space = _IS_SPACE[raw]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    up, down = _POWERS.upto(len(raw))
    sums = np.cumsum(_LOWERED[raw] * up[: len(raw)])
    hashes = _mixed((sums[ends - 1] - sums[starts - 1]) * down[starts])
    stops = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    return hashes, np.diff(np.searchsorted(starts, stops), prepend=0)


def shingle_sets(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of all runs of ``size`` words, or of
    the whole text if it has fewer."""
    start = 0
    while start < len(texts):
        stop, held = start, 0
        while stop < len(texts) and held < _SLICE:
            held += len(texts[stop])
            stop += 1
        hashes, counts = word_hashes(texts[start:stop])
        runs = np.zeros(len(hashes), np.uint64)
        for k in range(size):
            runs[: len(hashes) - k] = runs[: len(hashes) - k] * _U(_STEP) + hashes[k:]
        runs = _mixed(runs)
        for first, n in zip((np.cumsum(counts) - counts).tolist(), counts.tolist(), strict=True):
            if n >= size:
                own = np.sort(runs[first : first + n - size + 1])
                yield own[np.concatenate([[True], own[1:] != own[:-1]])]
            elif n:
                yield np.array([xxhash.xxh3_64_intdigest(hashes[first : first + n].tobytes())], np.uint64)
            else:
                yield hashes[:0]
        start = stop


def _least_shared(n: int, percent: int) -> int:
    return -(-percent * n // 100)


def signatures(own: np.ndarray, shared: np.ndarray, frequent: np.ndarray, percent: int) -> np.ndarray:
    """What a set is looked up by: similar sets have at least one in common.

    Tokens not known to be ``shared`` come first, ``frequent`` ones last.

    A similar set lacks at most ``slack`` of these tokens.  Among any ``slack + 1``
    tokens one is shared; in a class where two must be shared, one more token
    is needed.  Classes depend on the set's size, so that a set takes part in the
    size range of every larger partner too.
    """
    slack = len(own) - _least_shared(len(own), percent)
    rare = np.concatenate([own[~shared & ~frequent], own[shared & ~frequent]])
    if len(rare) > slack:
        return rare[: slack + 1]
    rest, need, out = own[frequent], slack + 1 - len(rare), [rare]
    for span in {len(own).bit_length() - 1, (len(own) * 100 // percent).bit_length() - 1}:
        if span < _PAIRS_FROM:
            out.append(rest[:need])
            continue
        classes = rest % _U(max(1, (1 << span) // _CLASS_SHARE))
        counted = np.ones(len(rest), np.int64)
        counted[np.unique(classes, return_index=True)[1]] = 0
        end = int(np.searchsorted(np.cumsum(counted), need)) + 1
        order = np.argsort(classes[:end], kind="stable")
        tokens, classes = rest[:end][order], classes[:end][order]
        for apart in range(1, len(tokens)):
            same = classes[apart:] == classes[:-apart]
            if not same.any():
                break
            out.append(_mixed(tokens[:-apart][same] * _U(3) + _mixed(tokens[apart:][same] + _U(span))))
    return np.concatenate(out)


def _profiles(size: int):
    """A row for each document, and one for each token that this task has seen
    in several of them."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "set_id", "n_shingles", "token", "n_docs"]
        pending, held = [], 0

        def repeated() -> pa.RecordBatch:
            tokens = np.concatenate(pending)
            pending.clear()
            tokens.sort()
            # Where equal neighbours begin and end; np.unique would take several times the memory.
            edges = np.flatnonzero(np.diff(tokens[1:] == tokens[:-1], prepend=False, append=False))
            tokens, counts = tokens[edges[::2]], edges[1::2] - edges[::2] + 1
            none = pa.nulls(len(tokens), pa.int64())
            return pa.RecordBatch.from_arrays([none, none, none, pa.array(tokens.view(np.int64)), pa.array(counts)], names)

        for batch in slices(batches):
            ids, sizes = [], []
            for own in shingle_sets(utf8(batch.column(1)), size):
                ids.append(xxhash.xxh3_64_intdigest(own.tobytes()) >> 1 if len(own) else None)
                sizes.append(len(own))
                pending.append(own)
                held += len(own)
                if held >= _GATHERED:
                    yield repeated()
                    held = 0
            none = pa.nulls(len(ids), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), none, none], names)
        if pending:
            yield repeated()

    return profile


def _frequent_tokens(profiles: DataFrame, bits: int) -> Broadcast:
    """A table of the tokens that many documents hold: 16 or, in large corpora,
    one in a million of all; so there are at most a million of them."""
    total = profiles.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    counts = profiles.where("token is not null").groupBy("token").agg(F.sum("n_docs").alias("n"))
    tokens = counts.where(F.col("n") >= max(16, total // 1_000_000)).select("token").toArrow().column(0).to_numpy().view(np.uint64)
    table = np.zeros(bits, bool)
    table[(tokens % _U(bits)).astype(np.int64)] = True
    return profiles.sparkSession.sparkContext.broadcast(np.packbits(table))


def _all_of(column: DataFrame) -> SeenAgain:
    """A filter that holds every value of a column of longs."""
    # Each value goes in twice, and so has been seen again.
    return seen_again(column, lambda batch: iter([np.repeat(_mixed(batch.column(0).to_numpy().view(np.uint64)), 2)]))


def _those_in(wanted: SeenAgain, batch: pa.RecordBatch) -> pa.RecordBatch:
    """The documents whose ids the filter holds, and a few others."""
    return batch.filter(pa.array(wanted(_mixed(batch.column(0).to_numpy().view(np.uint64)))))


class _Signer:
    """Set and signatures of each text that ``wanted`` names.

    One document speaks for all copies of a set; otherwise every signature of a
    copied text would look as if others had it too.
    """

    def __init__(self, wanted: SeenAgain, shared: SeenAgain, frequent: Broadcast, bits: int, size: int, percent: int) -> None:
        self.wanted, self.shared, self.frequent, self.bits, self.size, self.percent = wanted, shared, frequent, bits, size, percent

    def __call__(self, batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Tokens, number of those that no other document holds, and signatures."""
        for own in shingle_sets(utf8(_those_in(self.wanted, batch).column(1)), self.size):
            if len(own):
                at = (own % _U(self.bits)).astype(np.int64)
                frequent = (self.frequent.value[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
                shared = self.shared(own)
                yield own, len(own) - int(shared.sum()), signatures(own, shared, frequent, self.percent)

    def signature_hashes(self, batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        # Signatures are the smallest hashes of their sets; mixed, they fill all of a filter.
        return (_mixed(found) for *_, found in self(batch))


def _sketch(own: np.ndarray, bits: int = _SKETCH) -> np.ndarray:
    """A bit for each class of tokens: whether the set holds an odd number of them.

    Sets that differ in a number of tokens differ in so many bits at most.
    """
    return np.packbits(np.bincount((own % _U(bits)).astype(np.int64), minlength=bits).astype(np.uint8) & 1)


_SIGNED = "signature long, set_id long, n long, own long, sketch array<long>"


def _shared_signatures(signer: _Signer, repeated: SeenAgain):
    """A row for each set with signatures that others may have, and one for each of these."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # of the copies in a task, one will do
        names = [c.split()[0] for c in _SIGNED.split(", ")]
        for batch in slices(batches):
            sets, found, sketches = [], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for tokens, alone, signed in signer(batch):
                set_id = xxhash.xxh3_64_intdigest(tokens.tobytes()) >> 1
                signed = signed[repeated(_mixed(signed))]
                if set_id in seen or not len(signed):
                    continue
                seen.add(set_id)
                found.append(signed)
                sets.append((set_id, len(tokens), alone))
                sketches.append(_sketch(tokens).view(np.int64))
            columns = np.array(sets, np.int64).reshape(-1, 3).T
            each = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * (_SKETCH // 64), pa.int32()), pa.array(np.concatenate(sketches)))
            yield pa.RecordBatch.from_arrays([pa.nulls(len(sets), pa.int64()), *map(pa.array, columns), each], names)
            columns = np.repeat(columns, list(map(len, found[1:])), axis=1)
            signed = pa.array(np.concatenate(found).view(np.int64))
            yield pa.RecordBatch.from_arrays([signed, *map(pa.array, columns), pa.nulls(len(signed), each.type)], names)

    return sign


@F.pandas_udf(BooleanType())
def _similar(a: pd.Series, b: pd.Series, percent: pd.Series) -> pd.Series:
    def similar(x: bytes, y: bytes, least: int) -> bool:
        both = np.frombuffer(x + y, "<u8").copy()
        both.sort()
        shared = int((both[1:] == both[:-1]).sum())
        return 100 * shared >= least * (len(both) - shared)

    return pd.Series([similar(*row) for row in zip(a, b, percent, strict=True)], dtype=bool)


def _sizes_fit(n: Column, other: Column, percent: int) -> Column:
    return 100 * F.least(n, other) >= percent * F.greatest(n, other)


def _sketches_fit(n: Column, other: Column, sketch: Column, other_sketch: Column, percent: int) -> Column:
    """False only if the sets differ too much for the similarity."""
    apart = sum((F.bit_count(sketch[k].bitwiseXOR(other_sketch[k])) for k in range(_SKETCH // 64)), F.lit(0))
    return (100 + percent) * apart <= (100 - percent) * (n + other)


@F.pandas_udf(BooleanType())
def _own_sketches_fit(a: pd.Series, b: pd.Series, n: pd.Series, other: pd.Series, percent: pd.Series) -> pd.Series:
    """The same for sketches of a size that suits their sets."""

    def fit(x: bytes, y: bytes, most: int, percent: int) -> bool:
        x, y = (np.frombuffer(side, np.uint8) for side in (x, y))
        while len(x) != len(y):  # halves of the longer one, put together, are a sketch of half the size
            longer, y = (x, y) if len(x) > len(y) else (y, x)
            x = longer[: len(longer) // 2] ^ longer[len(longer) // 2 :]
        return (100 + percent) * int(np.bitwise_count(x ^ y).sum()) <= (100 - percent) * most

    return pd.Series([fit(*row) for row in zip(a, b, n + other, percent, strict=True)], dtype=bool)


def _verified(pairs: DataFrame, rows: DataFrame, firsts: DataFrame, size: int, percent: int, tables: Tables) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets are similar.

    Sketches, a sixteenth of the sets' size, go first; whole sets are only built
    and sent for pairs that these don't rule out.
    """

    def with_sets(pairs: DataFrame, content: str) -> DataFrame:
        involved = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        sets = tables.written(_sets(rows, firsts.join(involved, "set_id"), size, content))
        for side in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.col("n").alias(f"{side}_n"), F.col("content").alias(f"{side}_{content}")), side)
        return pairs

    sketched = with_sets(pairs, "sketch")
    near = tables.written(sketched.where(_own_sketches_fit("a_sketch", "b_sketch", "a_n", "b_n", F.lit(percent))).select("a", "b"))
    return with_sets(near, "tokens").where(_similar("a_tokens", "b_tokens", F.lit(percent))).select("a", "b")


def _sets(rows: DataFrame, members: DataFrame, size: int, content: str) -> DataFrame:
    """The ``sketch`` or all ``tokens`` of the sets of the documents ``members``
    (``doc_id``), and of a few others."""
    wanted = _all_of(members.select("doc_id"))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = list(shingle_sets(utf8(_those_in(wanted, batch).column(1)), size))
            ids = [xxhash.xxh3_64_intdigest(own.tobytes()) >> 1 for own in sets]
            if content == "sketch":
                found = (_sketch(own, 64 << (len(own) >> 4).bit_length()).tobytes() for own in sets)
            else:
                found = (own.astype("<u8").tobytes() for own in sets)
            columns = [pa.array(ids, pa.int64()), pa.array(map(len, sets), pa.int64()), pa.array(found, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["set_id", "n", "content"])

    return rows.mapInArrow(build, "set_id long, n long, content binary")


def _links(rows: DataFrame, profiles: DataFrame, size: int, percent: int, class_bits: int, tables: Tables) -> DataFrame:
    """Links between sets that connect all similar ones."""
    shared_tokens = seen_again(
        profiles.where("token is not null").select("token"), lambda batch: iter([np.repeat(batch.column(0).to_numpy().view(np.uint64), 2)])
    )
    firsts = profiles.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    rows = rows.where("doc_id is not null")
    signer = _Signer(_all_of(firsts.select("doc_id")), shared_tokens, _frequent_tokens(profiles, class_bits), class_bits, size, percent)
    repeated = seen_again(rows, signer.signature_hashes)
    signed = tables.written(rows.mapInArrow(_shared_signatures(signer, repeated), _SIGNED))
    members = signed.where("signature is not null").drop("sketch")
    # Small whole numbers take a fraction of what a ratio takes in the shuffle.
    lightest = F.min(F.struct(F.floor(1000 * F.col("own") / F.col("n")).alias("share"), "set_id", "n")).alias("hub")
    hubs = members.groupBy("signature").agg(lightest, F.count("*").alias("sets")).where("sets > 1").select("signature", "hub")
    others = tables.written(members.join(hubs, "signature").where(F.col("set_id") != F.col("hub.set_id")).select("signature", "set_id", "n", "hub").distinct())

    near = others.where(_sizes_fit(F.col("n"), F.col("hub.n"), percent))
    first = tables.written(near.select(F.least("hub.set_id", "set_id").alias("a"), F.greatest("hub.set_id", "set_id").alias("b")).distinct())
    links = tables.written(_verified(first, rows, firsts, size, percent, tables))

    # Hubs have met all others; what is left are sets of one signature in several components.
    groups = connected_components(links, tables)
    placed = others.join(groups, others["set_id"] == groups["node"], "left").select("signature", "set_id", "n", F.coalesce("component", "set_id").alias("component"))
    parts = placed.groupBy("signature", "component").agg(F.count("*").alias("size"))
    apart = parts.groupBy("signature").agg(F.max(F.struct("size", "component"))["component"].alias("main"), F.count("*").alias("parts")).where("parts > 1")
    sketches = signed.where("signature is null").groupBy("set_id").agg(F.first("sketch").alias("sketch"))
    mixed = tables.written(placed.join(apart.drop("parts"), "signature").join(sketches, "set_id"))
    met = mixed.select("signature", *(F.col(c).alias(f"other_{c}") for c in ("set_id", "n", "component", "sketch")))
    second = tables.written(
        mixed.where("component != main").join(met, "signature")
        .where(
            (F.col("component") != F.col("other_component")) & _sizes_fit(F.col("n"), F.col("other_n"), percent)
            & _sketches_fit(F.col("n"), F.col("other_n"), F.col("sketch"), F.col("other_sketch"), percent)
        )
        .select(F.least("set_id", "other_set_id").alias("a"), F.greatest("set_id", "other_set_id").alias("b")).distinct()
        .join(first, ["a", "b"], "left_anti")
    )
    return links.unionByName(_verified(second, rows, firsts, size, percent, tables))


def link_documents(docs: DataFrame, size: int = 4, percent: int = 85, class_bits: int = CLASS_BITS) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    Two documents are linked if their sets of distinct ``size``-word shingles have
    a Jaccard similarity of ``percent`` or more; ``component_id`` is the smallest
    ``doc_id`` that links lead to.  A text with fewer words is one shingle; one
    without words, null included, has none and is linked with nothing.  Repeated
    rows are copies of each other.  A row without an id gets the component of its
    copies, or null.  Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profiles = written(rows.mapInArrow(_profiles(size), "doc_id long, set_id long, n_shingles long, token long, n_docs long"))
    texts = profiles.where("n_shingles is not null").select("doc_id", "set_id", "n_shingles")
    tables = Tables(docs.sparkSession)
    groups = connected_components(_links(rows, profiles, size, percent, class_bits, tables), tables)
    firsts = texts.where("set_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("first_doc"))
    placed = written(firsts.join(groups, firsts["set_id"] == groups["node"], "left").select("set_id", "first_doc", F.coalesce("component", "set_id").alias("component")))
    tables.remove()
    heads = placed.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    of_set = placed.join(heads, "component").select("set_id", "component_id")
    linked = texts.where("set_id is not null").join(of_set, "set_id").select("doc_id", "n_shingles", "component_id")
    return linked.unionByName(texts.where("set_id is null").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id")))
