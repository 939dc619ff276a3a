"""Quality scores from the labelled documents whose texts are most alike.

A text's terms are its words and their shapes (``Word.###`` has the shape ``Aa.#``),
both hashed, and how often a word repeats the one before it.  Latent semantic
analysis of labelled documents reduces the terms to a few directions.  Every document is
compared with all labelled ones by cosine, in blocks, and the nearest vote for their
labels with their similarity as weight.

Labels are learned from at most ``max_labelled`` documents, chosen by a hash of
``doc_id``; their vectors are what is broadcast.  All documents are scored over
their whole text.

Missing text counts as empty.  A text without words, or unlike every labelled one, gets
the share of good documents among the labelled ones, or 0 if there are none.  Labels
other than 0 and 1 are ignored, repeated ones count repeatedly, repeated rows and rows
without ``doc_id`` are scored one by one, and other columns are ignored.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SHAPES, WORDS = 512, 1536
TERMS = SHAPES + WORDS + 1  # the last one counts repetitions
BLOCK_ROWS = 256
_REMEMBERED = 300_000
_LETTER, _DIGIT, _RUN = re.compile(r"[^\W\d_]"), re.compile(r"\d"), re.compile(r"(.)\1+")


def shape(word: str) -> str:
    """Letters as ``A`` or ``a``, digits as ``9``, and runs of one character once."""
    if word.isalpha() and word.islower():
        return "a"
    letters = _LETTER.sub(lambda m: "A" if m[0].isupper() else "a", word)
    return _RUN.sub(r"\1", _DIGIT.sub("9", letters))


class TermCounts:
    """Counts the terms of texts; remembers the terms of short words."""

    def __init__(self) -> None:
        self.known: dict[str, int] = {}

    def _terms(self, word: str) -> int:
        """The numbers of a word's shape and of the word itself, as one number."""
        found = self.known.get(word)
        if found is None:
            found = zlib.crc32(shape(word).encode()) % SHAPES * WORDS + zlib.crc32(word.lower().encode()) % WORDS
            if len(word) <= 64:
                if len(self.known) >= _REMEMBERED:
                    self.known.clear()
                self.known[word] = found
        return found

    def of(self, text: str | None) -> np.ndarray:
        words = (text or "").split()
        shapes, own = np.divmod(np.fromiter(map(self._terms, words), np.int64, len(words)), WORDS)
        repeated = sum(map(str.__eq__, words, words[1:]))
        return np.concatenate([np.bincount(shapes, minlength=SHAPES), np.bincount(own, minlength=WORDS), [repeated]]).astype(np.float32)


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Every row scaled to length 1; zero rows stay."""
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


@dataclass
class LatentSpace:
    """Term weights and the directions in which labelled documents differ most."""

    weights: np.ndarray
    directions: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, dimensions: int) -> LatentSpace:
        weights = (np.log((len(counts) + 1) / (1 + (counts > 0).sum(0))) + 0.1).astype(np.float32)
        rows = unit_rows(np.sqrt(counts) * weights)
        _, directions = np.linalg.eigh(rows.T @ rows)  # ascending
        return cls(weights, directions[:, -dimensions:].astype(np.float32))

    def project(self, counts: np.ndarray) -> np.ndarray:
        return unit_rows(unit_rows(np.sqrt(counts) * self.weights) @ self.directions)


def vote(rows: np.ndarray, labelled: np.ndarray, labels: np.ndarray, neighbours: int) -> np.ndarray:
    """The similarity-weighted share of label 1 among each row's nearest labelled vectors."""
    if not len(labels):
        return np.zeros(len(rows))
    similar = rows @ labelled.T
    nearest = np.argpartition(-similar, min(neighbours, len(labels)) - 1, axis=1)[:, :neighbours]
    weight = np.take_along_axis(similar, nearest, 1).clip(0).astype(np.float64)
    total = weight.sum(1)
    return np.where(total > 1e-6, (weight * labels[nearest]).sum(1) / np.maximum(total, 1e-6), labels.mean()).clip(0, 1)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counter = TermCounts()
    for batch in batches:
        rows = [counter.of(text.as_py()) for text in batch.column("text")]
        used = [np.flatnonzero(row) for row in rows]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), pa.array([u.astype("<u2").tobytes() for u in used], pa.binary()),
                                          pa.array([row[u].astype("<f4").tobytes() for row, u in zip(rows, used)], pa.binary())],
                                         ["doc_id", "label", "terms", "counts"])


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column | None = None, threshold: float = 0.3,
                  max_labelled: int = 8_000, dimensions: int = 32, neighbours: int = 9) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad).  Rows for which
    ``held_out`` holds, an expression on ``doc_id``, are scored but never learned from.
    """
    held_out = F.coalesce(held_out if held_out is not None else F.lit(False), F.lit(False))
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    chosen = (labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int").alias("label")).where("label IN (0, 1)").where(~held_out)
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(max_labelled))
    learned = (docs.join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label")
               .mapInArrow(_counted, "doc_id long, label int, terms binary, counts binary").orderBy("doc_id", "label", "terms", "counts").collect())
    counts = np.zeros((len(learned), TERMS), np.float32)
    for row, known in zip(counts, learned):
        row[np.frombuffer(known.terms, "<u2")] = np.frombuffer(known.counts, "<f4")
    space = LatentSpace.fit(counts, dimensions)
    model = docs.sparkSession.sparkContext.broadcast((space, space.project(counts), np.array([r.label for r in learned], np.float64)))

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TermCounts()
        space, labelled, own = model.value
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                some = batch.slice(start, BLOCK_ROWS)
                rows = space.project(np.array([counter.of(text.as_py()) for text in some.column("text")]))
                yield pa.RecordBatch.from_arrays([some.column("doc_id"), pa.array(vote(rows, labelled, own, neighbours))], ["doc_id", "score"])

    return (docs.mapInArrow(scored, "doc_id long, score double")
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")))


def run_score_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the whole ``documents`` table; a fifth of the labels, by ``doc_id`` hash, is held out."""
    return score_quality(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/labels.parquet"),
                         held_out=F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
