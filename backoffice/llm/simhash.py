"""Near-duplicate groups by SimHash fingerprints, compared exactly in tiles.

Every document gets a 64-bit fingerprint of its word shingles.  Equal
fingerprints are one node from then on, so copies are never paired.  The
distinct fingerprints are packed into tiles of one population count each, and
a pair of tiles is compared only if the two counts differ by no more than the
allowed distance, because each differing bit changes the count by one.  Inside
a pair of tiles the same holds for the upper and the lower half of the bits,
which skips most of the rest.  The comparison itself is an exclusive-or and a
bit count over numpy arrays, and each pair of tiles returns a forest of links
(at most one per fingerprint), not all pairs.

Missing text counts as empty; texts without words have fingerprint zero and are
linked like any others.  Every input row gives a row; rows that repeat a
``doc_id`` are alike.  Other columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backoffice.operators.graph import component_labels
from backoffice.session import ensure_checkpoint_dir

SEED = 42
TILE = 32_768
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Bit i is set if it is set in more than half of the shingles' hashes."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64)
    by_byte = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    counts = np.bincount(by_byte.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int(np.packbits(counts.ravel() * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """``doc_id`` and ``bits``: the fingerprint as a signed 64-bit integer."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary()).to_pylist()
            bits = np.array([fingerprint(t or b"", shingle_words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(bits)], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, bits long")


def _merge(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Give linked positions one label: the smallest position they reach."""
    while True:
        low = np.minimum(labels[left], labels[right])
        if (low == labels[left]).all() and (low == labels[right]).all():
            return
        for side in (left, right):
            np.minimum.at(labels, labels[side], low)
            np.minimum.at(labels, side, low)
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def near_links(left: np.ndarray, right: np.ndarray, max_bits: int, rows: int = 64) -> tuple[np.ndarray, np.ndarray]:
    """A forest that connects the fingerprints of two tiles within ``max_bits`` of each other.

    All fingerprints of a tile have one population count.  With the tiles sorted
    by the count of their upper half, the partners of equal upper counts form
    one run.
    """
    upper = [np.bitwise_count(x >> np.uint64(32)).astype(np.int64) for x in (left, right)]
    order = [np.argsort(x, kind="stable") for x in upper]
    (left, left_upper), (right, right_upper) = ((x[o], u[o]) for x, u, o in zip((left, right), upper, order))
    more = int(np.bitwise_count(right[0])) - int(np.bitwise_count(left[0]))
    labels = np.arange(len(left) + len(right))
    for count in np.unique(left_upper):
        start, stop = np.searchsorted(left_upper, [count, count + 1])
        # |d| + |more - d| <= max_bits for the difference d of the upper counts
        first = np.searchsorted(right_upper, count - (max_bits - more) // 2)
        last = np.searchsorted(right_upper, count + (max_bits + more) // 2 + 1)
        for at in range(start, stop, rows):
            near = np.bitwise_count(left[at:min(at + rows, stop), None] ^ right[None, first:last]) <= max_bits
            i, j = np.nonzero(near)
            if len(i):
                _merge(labels, i + at, j + first + len(left))
    both = np.concatenate([left, right])
    linked = both != both[labels]
    return both[linked], both[labels][linked]


def similar_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    nodes = marked.groupBy("bits").agg(F.min("doc_id").alias("first_id")).withColumn("ones", F.bit_count("bits"))

    parts = nodes.groupBy("ones").agg(F.ceil(F.count(F.lit(1)) / TILE).alias("parts"))  # 65 rows at most
    tiles = (nodes.join(F.broadcast(parts), "ones")
             .groupBy("ones", "parts", F.pmod(F.xxhash64("bits"), F.col("parts")).alias("part"))
             .agg(F.collect_list("bits").alias("tile")))
    # Each tile goes to all tiles with up to max_bits more ones, and to itself and its later siblings.
    partners = (tiles.select("ones", "part", "tile", F.explode(F.sequence("ones", F.col("ones") + max_bits)).alias("to"))
                .join(F.broadcast(parts.select(F.col("ones").alias("to"), F.col("parts").alias("to_parts"))), "to")
                .select("to", F.explode(F.sequence(F.when(F.col("to") == F.col("ones"), F.col("part")).otherwise(F.lit(0)).cast("long"),
                                                   F.col("to_parts") - 1)).alias("to_part"), "tile"))
    pairs = partners.join(tiles.select(F.col("ones").alias("to"), F.col("part").alias("to_part"),
                                       F.col("tile").alias("to_tile")), ["to", "to_part"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column("tile"), batch.column("to_tile")):
                ends = near_links(*(x.values.to_numpy(zero_copy_only=False).view(np.uint64) for x in (left, right)), max_bits)
                yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in ends], ["left", "right"])

    links = pairs.select("tile", "to_tile").mapInArrow(compared, "left long, right long")
    roots = nodes.join(component_labels(links), nodes.bits == F.col("node"), "left").select(
        "bits", "first_id", F.coalesce("component", "bits").alias("root"))
    firsts = roots.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (marked.join(roots.join(firsts, "root").select("bits", "component_id"), "bits")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def run_similar_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table: 4-word shingles, at most 4 differing bits."""
    return similar_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
