"""Quality classifier by co-training.

One classifier sees the text, the other what is known about the page: source,
language and length.  Over some rounds each passes the labels it is most sure
of on to the other, so that all unlabelled documents teach too.  Both are then
calibrated on labelled documents and combined to score all documents.

Unlabelled documents stay where they are: each step of a fit adds up their part in
sums of a fixed size.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketstar.llm.text import written

#: Bins of a number by its rank among all documents; what marks bad pages is rare.
RANKS = (0.05, 0.1, 0.25, 0.5, 0.75, 0.85, 0.9, 0.95, 0.98)
BINS = len(RANKS) + 1


@dataclass(frozen=True)
class CoTraining:
    labelled: int = 20_000  # labelled documents used, at most
    rounds: int = 5
    steps: int = 12  # of each fit, at most
    confident: float = 0.95  # probability from which a label is passed on
    threshold: float = 0.3  # lowest score of a document that is kept: losing a good one costs more


def text_features(text: str) -> list[float]:
    """What a text looks like, whatever its language and length."""
    words = text.split()
    n, chars = max(1, len(words)), max(1, len(text))
    letters = text.lower()
    changed = sum(map(str.isupper, text))
    return [
        math.log1p(len(words)),
        sum(map(text.count, "#*$%&|<>{}\\^~")) / n,
        text.count(" | ") / n,
        changed / chars,
        text.count("!") / n,
        sum(map(text.count, ".?,;:")) / n,
        sum(map(text.count, "0123456789")) / chars,
        (len(text) - text.count(" ") - text.count("\n")) / n,
        sum(map(eq, words, words[1:])) / n,
        len(set(letters.split())) / n**0.85,
        text.count("\n") / n,
        len(set(zip(words, words[1:], words[2:], strict=False))) / n,
    ]


def page_features(source: str | None, lang: str | None, n_chars: int | None) -> tuple[list[float], list[int]]:
    """Length as a number; source and language as hashed categories."""
    return [math.log1p(max(0, n_chars or 0))], [zlib.crc32((source or "").encode()) % 64, 64 + zlib.crc32((lang or "").encode()) % 16]


N_TEXT, SOURCES, LANGUAGES = len(text_features("")), 64, 16
N_NUMBERS = N_TEXT + 1


def _features(batch: pa.RecordBatch) -> np.ndarray:
    """A row for each document: numbers of the text, number and categories of the page."""
    texts, sources, languages = (batch.column(c).to_pylist() for c in ("text", "source", "lang"))
    rows = []
    for text, source, lang in zip(texts, sources, languages, strict=True):
        numbers, categories = page_features(source, lang, len(text or ""))
        rows.append([*text_features(text or ""), *numbers, *categories])
    return np.array(rows, float).reshape(len(rows), N_NUMBERS + 2)


def _binned(x: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Features with the bin in place of each number."""
    return np.stack([*(np.searchsorted(e, column, "left") for e, column in zip(edges, x.T, strict=False)), *x.T[N_NUMBERS:]], 1).astype(np.uint8)


@dataclass
class View:
    """Logistic regression on some of the binned features, with a calibration on top."""

    columns: slice
    starts: np.ndarray  # first weight of each column
    weights: np.ndarray
    scale: float = 1.0
    offset: float = 0.0

    def raw(self, bins: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        weights = self.weights if weights is None else weights
        return weights[0] + weights[bins[:, self.columns] + self.starts].sum(1)

    def logit(self, bins: np.ndarray) -> np.ndarray:
        return self.scale * self.raw(bins) + self.offset

    def sums(self, bins: np.ndarray, y: np.ndarray, weight: float) -> np.ndarray:
        """Curvature and, in the last row, slope of the log-likelihood."""
        x = np.zeros((len(bins), len(self.weights)))
        x[:, 0] = 1
        x[np.arange(len(bins))[:, None], bins[:, self.columns] + self.starts] = 1
        p = _probability(self.raw(bins))
        return weight * np.vstack([(x * np.maximum(p * (1 - p), 1e-4)[:, None]).T @ x, x.T @ (y - p)])

    def step(self, sums: np.ndarray, ridge: float = 1.0) -> float:
        """Move the weights towards the best fit; returns how far."""
        change = np.linalg.solve(sums[:-1] + ridge * np.eye(len(self.weights)), sums[-1] - ridge * self.weights)
        self.weights = self.weights + change
        return float(np.abs(change).max())


def _new_views() -> list[View]:
    text, page = 1 + BINS * np.arange(N_TEXT), np.array([1, 1 + BINS, 1 + BINS])
    return [
        View(slice(0, N_TEXT), text, np.zeros(1 + BINS * N_TEXT)),
        View(slice(N_TEXT, None), page, np.zeros(1 + BINS + SOURCES + LANGUAGES)),
    ]


def _probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def _taught(teacher: View, past: list[np.ndarray], bins: np.ndarray, confident: float) -> np.ndarray:
    """Labels that the teacher has passed on: of each document the first it was sure of, or -1."""
    labels = np.full(len(bins), -1)
    for weights in past:
        p = _probability(teacher.raw(bins, weights))
        labels = np.where((labels < 0) & (np.maximum(p, 1 - p) >= confident), p > 0.5, labels)
    return labels


def _unlabelled_sums(pool: DataFrame, views: list[View], past: list[list[np.ndarray]], confident: float) -> list[np.ndarray]:
    """Each view's sums over the unlabelled documents that the other view has labelled."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(v.weights) + 1, len(v.weights))) for v in views]
        for batch in batches:
            bins = np.frombuffer(b"".join(batch.column(0).to_pylist()), np.uint8).reshape(batch.num_rows, -1)
            for k, view in enumerate(views):
                y = _taught(views[1 - k], [weights[1 - k] for weights in past], bins, confident)
                sums[k] += view.sums(bins[y >= 0], y[y >= 0], 0.3)
        yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in sums], ["text", "page"])

    total = [np.zeros((len(v.weights) + 1, len(v.weights))) for v in views]
    for row in pool.mapInArrow(add, "text binary, page binary").toLocalIterator():
        for sums, more in zip(total, row, strict=True):
            sums += np.frombuffer(more).reshape(sums.shape)
    return total


@dataclass
class QualityModel:
    edges: np.ndarray
    text: View
    page: View
    prior: float  # logit of the share of good documents

    @classmethod
    def fit(cls, edges: np.ndarray, bins: np.ndarray, labels: np.ndarray, pool: DataFrame, settings: CoTraining) -> QualityModel:
        """``bins`` and ``labels`` (1 good, 0 bad) of labelled documents; ``pool``: bins of all unlabelled ones."""
        views = _new_views()
        held = np.arange(len(labels)) % 4 == 0  # for the calibration alone
        fitting = ~held
        if len(set(labels[fitting])) < 2 or len(set(labels[held])) < 2:
            fitting = held = np.ones(len(labels), bool)
        past: list[list[np.ndarray]] = []
        for _ in range(settings.rounds + 1):
            for _ in range(settings.steps):
                sums = [view.sums(bins[fitting], labels[fitting], 1.0) for view in views]
                if past:
                    sums = [own + more for own, more in zip(sums, _unlabelled_sums(pool, views, past, settings.confident), strict=True)]
                if max([view.step(x) for view, x in zip(views, sums, strict=True)]) < 0.01:
                    break
            past.append([view.weights for view in views])
        y = labels[held]
        prior = math.log((y.sum() + 1) / (len(y) - y.sum() + 1))
        for view in views:
            view.offset, view.scale = _calibration(view.raw(bins[held]), y)
            if view.scale <= 0:  # worse than a guess: the view says nothing
                view.scale, view.offset = 0.0, prior
        return cls(edges, *views, prior)

    def score(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of good quality by text, by page and by both."""
        bins = _binned(x, self.edges)
        text, page = self.text.logit(bins), self.page.logit(bins)
        return _probability(text), _probability(page), _probability(text + page - self.prior)


def _calibration(raw: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 12) -> np.ndarray:
    x, w = np.stack([np.ones(len(raw)), raw], 1), np.zeros(2)
    for _ in range(steps):
        p = _probability(x @ w)
        w += np.linalg.solve((x * np.maximum(p * (1 - p), 1e-4)[:, None]).T @ x + ridge * np.eye(2), x.T @ (y - p) - ridge * w)
    return w


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _fit(features: DataFrame, labels: DataFrame, settings: CoTraining) -> QualityModel | None:
    """None if there are no labels of one kind."""
    known = labels.where("doc_id is not null and quality is not null").groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.min("quality").alias("quality"))
    ids = features.select("doc_id").join(known, "doc_id").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.labelled)
    # Bounded by the settings, so small enough to broadcast.
    found = features.join(F.broadcast(ids), "doc_id").select("doc_id", "quality", "x").toPandas().sort_values("doc_id", kind="stable")
    if found["quality"].nunique() < 2:
        return None
    ranks = features.agg(*(F.percentile_approx(F.get("x", F.lit(k)), list(RANKS), 10_000) for k in range(N_NUMBERS))).first()
    edges = np.array(ranks, float)

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in _binned(_matrix(batch.column(0)), edges)], pa.binary())], ["bins"])

    pool = written(features.join(known, "doc_id", "left_anti").select("x").mapInArrow(binned, "bins binary"))
    return QualityModel.fit(edges, _binned(np.array(found["x"].tolist()), edges), found["quality"].to_numpy(), pool, settings)


def classify_quality(docs: DataFrame, labels: DataFrame, settings: CoTraining | None = None) -> DataFrame:
    """``doc_id``, ``text_score``, ``page_score``, ``score`` and ``kept`` for
    every row of ``docs`` (``doc_id``, ``text``, ``lang``, ``source``), learning from
    ``labels`` (``doc_id``, ``quality`` 1 or 0).

    A text without a word, null included, scores 0 and is not kept.  If labels of
    one kind are missing, all other documents score 1 and are kept.  Of several
    labels for one id the lowest counts.  Repeated rows and null ids are
    scored like any other; other columns are ignored.
    """
    settings = settings or CoTraining()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *(F.col(c).cast("string").alias(c) for c in ("source", "lang")))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            empty = [not (t or "").split() for t in batch.column("text").to_pylist()]
            x = pa.array(_features(batch).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(empty, pa.bool_()), x], ["doc_id", "empty", "x"])

    features = written(rows.mapInArrow(describe, "doc_id long, empty boolean, x array<double>"))
    shared = docs.sparkSession.sparkContext.broadcast(_fit(features, labels, settings))

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            ones = np.ones(batch.num_rows)
            scores = model.score(_matrix(batch.column("x"))) if model and batch.num_rows else (ones, ones, ones)
            empty = np.array(batch.column("empty").to_pylist(), bool)
            scores = [np.where(empty, 0.0, s) for s in scores]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, scores), pa.array((scores[2] >= settings.threshold) & ~empty)],
                ["doc_id", "text_score", "page_score", "score", "kept"],
            )

    return features.mapInArrow(classify, "doc_id long, text_score double, page_score double, score double, kept boolean")
