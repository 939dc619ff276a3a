"""Exact top-k search by inner product, with a table of distances to pivots.

Vectors are scaled to integers, so scores are exact.  For every vector the
distances to a few dozen pivots are computed once.  The triangle inequality turns
them into a lower bound on the distance between a query and a candidate, and, as
``2 q.x = |q|^2 + |x|^2 - |q - x|^2``, into an upper bound on their score.  Each
query looks at candidates in the order of their bounds and stops when no bound
left reaches its k-th best score.

Queries and candidates meet in blocks; each pair of blocks returns k rows per query
at most, from which the best k are kept.

Vectors that are null, or hold null or non-finite components, take no part, nor do
rows without an id.  If an id repeats, each of its rows is searched for and found on
its own.  Vectors of different lengths are not compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backoffice.session import ensure_checkpoint_dir

PIVOTS = 32
QUERY_BLOCK, CANDIDATE_BLOCK = 1024, 8192


def scaled_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """``row_key``, ``vec_id``, ``size`` and ``vector`` with ``floor(scale * x)`` for every component."""
    component = lambda x: F.floor(x.cast("double") * scale).cast("double")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull())
            .where(F.forall("embedding", finite))
            .select(F.monotonically_increasing_id().alias("row_key"), F.col("vec_id").cast("long").alias("vec_id"), F.size("embedding").alias("size"), F.transform("embedding", component).alias("vector")))


def with_pivot_distances(vectors: DataFrame, pivots: dict[int, np.ndarray]) -> DataFrame:
    """Add ``distances`` to the pivots of the vector's size."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            distances = []
            for vector in batch.column("vector"):
                x = vector.values.to_numpy(zero_copy_only=False)
                distances.append(np.sqrt(((pivots[len(x)] - x) ** 2).sum(1)) if len(x) in pivots else np.zeros(0))
            yield batch.append_column("distances", pa.array(distances, pa.list_(pa.float64())))

    return vectors.mapInArrow(measured, "row_key long, vec_id long, size int, vector array<double>, distances array<double>")


def block_top_k(queries: tuple[np.ndarray, ...], candidates: tuple[np.ndarray, ...], k: int, step: int = 256) -> Iterator[tuple[int, int, int, int, int]]:
    """The best ``k`` candidates of each query, ties to the smaller id; both sides are row keys, ids, vectors and pivot distances."""
    keys, ids, vectors, distances = candidates
    order = np.lexsort((keys, ids))
    keys, ids, vectors, distances = keys[order], ids[order], vectors[order], np.ascontiguousarray(distances[order].T)
    norms = (vectors**2).sum(1)
    gap = np.empty(len(ids))
    for query_key, query_id, query, to_pivots in zip(*queries):
        nearest = np.zeros(len(ids))
        for row, distance in zip(distances, to_pivots):
            np.maximum(nearest, np.abs(np.subtract(row, distance, out=gap), out=gap), out=nearest)
        bounds = ((query @ query) + norms - nearest**2) / 2 + 0.5  # scores are whole numbers, so rounding is covered
        bounds[keys == query_key] = -np.inf
        best, scores, worst = np.zeros(0, np.int64), np.zeros(0), -np.inf
        first = np.argpartition(-bounds, min(step, len(ids) - 1))[:step]
        waiting = first[np.argsort(-bounds[first])]
        while len(waiting):
            for at in range(0, len(waiting), step):
                some = waiting[at:at + step]
                if bounds[some[0]] < worst or bounds[some[0]] == -np.inf:
                    break
                found = vectors[some] @ query
                good = (found >= worst) & (bounds[some] > -np.inf)
                if good.any():
                    best, scores = np.concatenate([best, some[good]]), np.concatenate([scores, found[good]])
                    kept = np.lexsort((best, -scores))[:k]
                    best, scores = best[kept], scores[kept]
                    worst = scores[-1] if len(best) == k else -np.inf
            bounds[first] = -np.inf
            waiting = np.flatnonzero((bounds >= worst) & (bounds > -np.inf)) if len(first) else first
            waiting, first = waiting[np.argsort(-bounds[waiting])], waiting[:0]
        yield from zip([int(query_key)] * len(best), [int(query_id)] * len(best), keys[best].tolist(), ids[best].tolist(), scores.astype(np.int64).tolist())


def top_k(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0) -> DataFrame:
    """``query_id, rank, vec_id, score``: for every query row the ``k`` best other rows."""
    ensure_checkpoint_dir(vectors.sparkSession)
    scaled = scaled_vectors(vectors, scale)
    chosen = scaled.orderBy(F.xxhash64("vec_id"), "vec_id", "row_key").limit(PIVOTS).collect()
    pivots = {n: np.array([r["vector"] for r in chosen if r["size"] == n]) for n in {r["size"] for r in chosen}}
    ready = with_pivot_distances(scaled, pivots).checkpoint()
    queries = ready.where(is_query)
    n_queries, n_candidates = queries.count(), ready.count()

    def blocks(rows: DataFrame, n: int, size: int, name: str) -> DataFrame:
        return (rows.groupBy("size", F.pmod(F.xxhash64("row_key"), F.lit(max(1, ceil(n / size)))).alias(f"{name}_block"))
                .agg(F.collect_list(F.struct("row_key", "vec_id", "vector", "distances")).alias(name)))

    to_all = F.explode(F.sequence(F.lit(0), F.lit(max(1, ceil(n_candidates / CANDIDATE_BLOCK)) - 1)).cast("array<long>"))
    pairs = (blocks(queries, n_queries, QUERY_BLOCK, "queries").withColumn("candidates_block", to_all)
             .join(blocks(ready, n_candidates, CANDIDATE_BLOCK, "candidates"), ["size", "candidates_block"]))

    def arrays(block: pa.Scalar) -> tuple[np.ndarray, ...]:
        rows = block.values
        flat = lambda name: rows.field(name).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
        return rows.field("row_key").to_numpy(), rows.field("vec_id").to_numpy(), flat("vector"), flat("distances")

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some, others in zip(batch.column("queries"), batch.column("candidates")):
                found = list(block_top_k(arrays(some), arrays(others), k))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], ["query_key", "query_id", "row_key", "vec_id", "score"])

    best_first = Window.partitionBy("query_key").orderBy(F.desc("score"), "vec_id", "row_key")
    return (pairs.select("queries", "candidates").mapInArrow(searched, "query_key long, query_id long, row_key long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_top_k(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 best matches in the whole ``embeddings`` table for every id divisible by 20."""
    return top_k(spark.read.parquet(f"{source_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
