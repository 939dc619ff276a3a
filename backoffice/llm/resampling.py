"""Draws the documents of a corpus that look most like a target collection.

Every run of one to ``max_run`` words is a feature and falls into one of a fixed
number of buckets.  A bucket's gain tells how much commoner it is in the target
than in the corpus; a document's weight is the mean gain of its features.  Adding
Gumbel noise to the weights and taking the highest sums draws documents without
replacement with chances that follow their weights.  The noise comes from a hash of
``doc_id``, so the same documents are drawn in every run.

Texts are split once: what is kept of a document are its features' bucket numbers,
in the shared checkpoint folder.  Statistics are summed inside each task first, and
the ranks come from sorted ranges, so no task sees all documents.

Missing text has no words.  Repeated rows and rows without ``doc_id`` count in the
statistics, are scored one by one, and may each be drawn; a missing id reads as an
empty one in the hash and sorts first among equal scores.  Without documents the
result is empty, and without a target all its counts are zero.  Other columns are
ignored.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from itertools import chain
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backoffice.session import ensure_checkpoint_dir

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_REMEMBERED = 200_000
_LONGEST_REMEMBERED = 64


class FeatureBuckets:
    """Splits texts into words and hashes runs of words into buckets."""

    def __init__(self, buckets: int, max_run: int):
        from tokenizers import Regex
        from tokenizers.pre_tokenizers import Split

        self.splitter = Split(Regex(WORD), "removed", invert=True)
        self.buckets, self.max_run = buckets, max_run
        self.known: dict[str, int] = {}

    def _bucket(self, feature: str) -> int:
        found = self.known.get(feature)
        if found is None:
            found = zlib.crc32(feature.encode()) % self.buckets
            if len(feature) <= _LONGEST_REMEMBERED:
                if len(self.known) >= _REMEMBERED:
                    self.known.clear()
                self.known[feature] = found
        return found

    def of(self, text: str | None) -> tuple[int, np.ndarray]:
        """The number of words, and the bucket of every feature."""
        if not text:
            return 0, np.zeros(0, np.uint32)
        lowered = text.encode().lower().decode()  # bytes.lower() changes A-Z only
        places = [place for _, place in self.splitter.pre_tokenize_str(lowered)]
        words = [lowered[start:end] for start, end in places]
        runs = chain(words, *([" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] for n in range(2, self.max_run + 1)))
        return len(words), np.fromiter(map(self._bucket, runs), np.uint32)


def _features(texts: DataFrame, buckets: int, max_run: int) -> DataFrame:
    """``doc_id, n_words, features``: the features' buckets as unsigned 32-bit integers."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = FeatureBuckets(buckets, max_run)
        for batch in batches:
            found = [hashed.of(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([n for n, _ in found], pa.int64()),
                                              pa.array([f.astype("<u4").tobytes() for _, f in found], pa.binary())],
                                             ["doc_id", "n_words", "features"])

    return texts.mapInArrow(split, "doc_id long, n_words long, features binary")


def _histogram(features: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs; a task sends one row per bucket at most."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for features in batch.column("features"):
                total += np.bincount(np.frombuffer(features.as_buffer(), "<u4"), minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for bucket, n in features.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio between a bucket's smoothed shares of the target and of the corpus."""
    all_corpus, all_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([floor(1000 * log((t + 1.0) * all_corpus / ((s + 1.0) * all_target))) for s, t in zip(corpus.tolist(), target.tolist())],
                    np.int64)


def gumbel_noise(seed: str, doc_id: int | None) -> int:
    """Thousandths of a Gumbel variate from the hash of an id."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return floor(-1000 * log(-log((drawn + 0.5) / 4294967296)))


def ranked(rows: DataFrame, order: list[Column], first: int) -> DataFrame:
    """``rows`` with their ``rank`` by ``order``, from 1; null beyond the ``first`` ones."""
    placed = (rows.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("place", F.monotonically_increasing_id()).checkpoint())
    part = F.shiftright("place", 33).cast("int")  # the lower bits number the rows of a partition
    sizes = dict(placed.groupBy(part.alias("part")).count().collect())
    before = np.cumsum([0, *(sizes.get(i, 0) for i in range(max(sizes, default=0) + 1))]).tolist()
    rank = F.element_at(F.lit(before), part + 1) + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return placed.withColumn("rank", F.when(rank <= first, rank)).drop("place")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20,
             max_run: int = 1, buckets: int = 10_000, seed: str = "2024") -> DataFrame:
    """``doc_id, n_words, n_features, weight, score, rank``; ``rank`` is null for documents that are not drawn.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``.  ``percent`` of the
    documents with at least ``min_words`` words are drawn, ties to the smaller id.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    features = _features(docs.select(F.col("doc_id").cast("long"), "text"), buckets, max_run).checkpoint()
    wanted = _features(target.select(F.lit(None).cast("long").alias("doc_id"), "text"), buckets, max_run)
    gains = bucket_gains(_histogram(features, buckets), _histogram(wanted, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.frombuffer(features.as_buffer(), "<u4") for features in batch.column("features")]
            weights = [int(gains[f].sum()) // len(f) if len(f) else 0 for f in found]
            scores = [weight + gumbel_noise(seed, doc_id) for weight, doc_id in zip(weights, batch.column("doc_id").to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_words"), pa.array(map(len, found), pa.int64()),
                                              pa.array(weights, pa.int64()), pa.array(scores, pa.int64())],
                                             ["doc_id", "n_words", "n_features", "weight", "score"])

    scored = features.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long, score long")
    eligible = F.col("n_words") >= min_words
    drawn = features.where(eligible).count() * percent // 100
    return (ranked(scored.where(eligible), [F.desc("score"), F.asc("doc_id")], drawn)
            .unionByName(scored.where(~eligible).withColumn("rank", F.lit(None).cast("long"))))


def run_resample(spark: SparkSession, source_dir: str) -> DataFrame:
    """Draw a tenth of the ``documents`` table, those most like the ``benchmark`` table."""
    drawn = resample(spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
