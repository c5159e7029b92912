"""Language identification with a string kernel.

Two texts are as similar as the sets of byte n-grams (two, three and four
bytes) that they share: the blended-spectrum presence kernel, normalised.  The
kernel against a few landmark texts gives Nyström features, on which one ridge
regression per language is fitted.  Scoring a batch is two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LETTER = regex.compile(r"\p{L}")
UNKNOWN = "und"
_CODES = 1 << 18
_ROWS, _PART = 256, 1 << 20


@dataclass(frozen=True)
class KernelSettings:
    per_language: int = 300  # training texts of a language, at most
    landmarks: int = 128  # in all, but at least least_landmarks of each language
    least_landmarks: int = 8
    ridge: float = 1e-2


def _ngram_codes(text: bytes) -> Iterator[np.ndarray]:
    """Hashed codes of all two-, three- and four-byte pieces of a text."""
    for start in range(0, max(1, len(text)), _PART):
        b = np.frombuffer(text[start : start + _PART + 3], np.uint8).astype(np.uint32)
        code = b
        for n in (1, 2, 3):
            if len(b) <= n:
                break
            code = code[:-1] * np.uint32(257) + b[n:]
            yield (code * np.uint32(2654435761) + np.uint32(n)) >> np.uint32(14)


@dataclass
class KernelClassifier:
    languages: list[str]
    column: np.ndarray  # of each n-gram code; the last column stands for all others
    landmarks: np.ndarray  # normalised presence by n-gram and landmark
    weights: np.ndarray  # by landmark and language

    @classmethod
    def fit(cls, texts: list[str], labels: list[str], settings: KernelSettings) -> KernelClassifier:
        languages = sorted(set(labels))
        # Short cuttings of the texts teach how little text looks.
        rows = [(piece, label) for text, label in zip(texts, labels, strict=True) for piece in (text, text[:60], text[60:300]) if LETTER.search(piece)]
        if not rows:
            return cls([], np.zeros(_CODES, np.int32), np.zeros((1, 1)), np.zeros((1, 0)))
        found = np.zeros(_CODES)
        each, marks = max(settings.least_landmarks, settings.landmarks // len(languages)), []
        for language in languages:
            own = [row for row in rows if row[1] == language]
            marks += [own[k] for k in np.linspace(0, len(own) - 1, min(each, len(own))).astype(int)]
        for piece, _ in marks:
            seen = np.zeros(_CODES, bool)
            for codes in _ngram_codes(piece.lower().encode()):
                seen[codes] = True
            found += seen
        found[found == len(marks)] *= len(marks) == 1
        chosen = np.flatnonzero(found)  # every n-gram of a landmark, unless all have it
        column = np.full(_CODES, len(chosen), np.int32)
        column[chosen] = np.arange(len(chosen))
        model = cls(languages, column, np.zeros((len(chosen), 1)), np.zeros((1, 1)))
        model.landmarks = model.presence([p for p, _ in marks]).T
        kernel = model.landmarks.T @ model.landmarks
        values, vectors = np.linalg.eigh(kernel.astype(np.float64))
        good = values > 1e-6 * max(values.max(), 1e-12)
        root = vectors[:, good] / np.sqrt(values[good])
        features = np.concatenate([model.presence([p for p, _ in rows[k : k + _ROWS]]) @ model.landmarks for k in range(0, len(rows), _ROWS)]) @ root
        target = np.array([[label == own for own in languages] for _, label in rows], float)
        gram = features.T @ features + settings.ridge * np.eye(features.shape[1])
        model.weights = (root @ np.linalg.solve(gram, features.T @ target)).astype(np.float32)
        return model

    def presence(self, texts: list[str]) -> np.ndarray:
        """Which of the n-grams each text holds, each row of length one."""
        rows = np.zeros((len(texts), self.column.max() + 1), np.float32)
        for row, text in zip(rows, texts, strict=True):
            for codes in _ngram_codes(text.lower().encode()):
                row[self.column[codes]] = 1
        rows = rows[:, : len(self.landmarks)]
        return rows / np.maximum(np.sqrt(rows.sum(1, keepdims=True)), 1)

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """Language and score (0 to 1) of each text."""
        out = [(UNKNOWN, 0.0)] * len(texts)
        known = [k for k, text in enumerate(texts) if text and self.languages and LETTER.search(text)]
        for start in range(0, len(known), _ROWS):
            own = known[start : start + _ROWS]
            scores = self.presence([texts[k] for k in own]) @ self.landmarks @ self.weights
            for k, best, score in zip(own, scores.argmax(1), scores.max(1), strict=True):
                out[k] = self.languages[best], float(min(max(score, 0.0), 1.0))
        return out


def identify_languages(docs: DataFrame, training: Column, settings: KernelSettings | None = None) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for every row of ``docs``.

    Learns from ``text`` and ``lang`` of the rows where ``training`` holds and
    ``lang`` is not null: for each language up to ``per_language`` of them, drawn
    by a hash of the id.  Texts without a letter, null ones included, are
    ``und`` with score 0, as are all if there is nothing to learn from.  Equal
    scores go to the language first in the alphabet.  Repeated rows and null ids
    are kept; other columns are ignored.
    """
    settings = settings or KernelSettings()
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("lang").cast("string").alias("lang"), training.alias("training"))
    labelled = rows.where("training and lang is not null and text is not null")
    drawn = (
        labelled.select("doc_id", "lang")
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")))
        .where(F.col("place") <= settings.per_language)
        .select("doc_id").distinct()
    )
    # At most per_language ids of each language, so small enough to broadcast.
    sample = labelled.join(F.broadcast(drawn), "doc_id").select("doc_id", "text", "lang").toPandas().sort_values(["doc_id", "lang", "text"])
    model = KernelClassifier.fit(sample["text"].tolist(), sample["lang"].tolist(), settings)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = shared.value.predict(batch.column(1).to_pylist())
            out = [batch.column(0), pa.array([x for x, _ in found], pa.string()), pa.array([x for _, x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(out, ["doc_id", "lang_pred", "score"])

    return rows.select("doc_id", "text").mapInArrow(identify, "doc_id long, lang_pred string, score double")
