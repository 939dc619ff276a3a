"""Token-id files: a corpus as compressed id streams, written and read back by Spark.

Documents are put in ``doc_id`` order by range partitions.  Each file row is a
shard: the ids of consecutive documents, coded in independent checksummed blocks
(see ``range_coder``), with the documents' ids and lengths.  Spark writes the
files, so a lost executor never leaves half a shard behind, and any store that
Spark can write to will do.

Missing text counts as empty and leaves the end id alone.  Every input row is
written, repeated ones too; rows without ``doc_id`` come first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backoffice.llm import range_coder
from backoffice.llm.word_ids import tokenizer_path, word_ids
from backoffice.session import new_run_id, shared_dir

SHARD_IDS = 6_000_000
_SHARD = pa.schema([("first_id", pa.int64()), ("last_id", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                    ("total", pa.int64()), ("symbols", pa.binary()), ("frequencies", pa.binary()),
                    ("blocks", pa.list_(pa.binary())), ("checksums", pa.list_(pa.int64()))])
_SHARD_TYPES = ("first_id long, last_id long, doc_ids array<long>, lengths array<long>, total long, symbols binary, "
                "frequencies binary, blocks array<binary>, checksums array<long>")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Write the ids of every document, each followed by ``end_id``, in ascending ``doc_id`` order."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer)
        doc_ids, lengths, parts, held = [], [], [], 0

        def shard() -> pa.RecordBatch:
            row = {"first_id": doc_ids[0], "last_id": doc_ids[-1], "doc_ids": doc_ids, "lengths": lengths}
            return pa.RecordBatch.from_pylist([row | range_coder.encode(np.concatenate(parts))], _SHARD)

        for batch in batches:
            ids_of = iter(batch.column("doc_id").to_pylist())
            for ids, ends in encoder.encode(batch.column("text")):
                with_ends = np.insert(ids, ends, end_id)
                lengths += np.diff(ends, prepend=0).__add__(1).tolist()
                doc_ids += [next(ids_of) for _ in ends]
                parts.append(with_ends)
                held += len(with_ends)
                if held >= SHARD_IDS:
                    yield shard()
                    doc_ids, lengths, parts, held = [], [], [], 0
        if doc_ids:
            yield shard()

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(shards, _SHARD_TYPES).write.parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Decode the files: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids_crc32``."""
    coded = spark.read.parquet(path)
    # One small row per shard of millions of ids.
    earlier = Window.orderBy("first_id", "last_id", "checksums").rowsBetween(Window.unboundedPreceding, -1)
    starts = coded.select("first_id", "last_id", F.slice("checksums", 1, 1).alias("checksums"), "total").select(
        "first_id", "last_id", "checksums", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("shard_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                ids = range_coder.decode(shard)
                ends = np.cumsum(shard["lengths"])
                data = memoryview(ids.astype("<u4").tobytes())
                sums = [zlib.crc32(data[4 * (end - length):4 * end]) for length, end in zip(shard["lengths"], ends.tolist())]
                n = len(sums)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard["first_id"]] * n, pa.int64()), pa.array([shard["last_id"]] * n, pa.int64()),
                     pa.array([shard["checksums"][:1]] * n, pa.list_(pa.int64())), pa.array(shard["doc_ids"], pa.int64()),
                     pa.array(ends - shard["lengths"]), pa.array(shard["lengths"], pa.int64()), pa.array(sums, pa.int64())],
                    ["first_id", "last_id", "checksums", "doc_id", "at", "n_tokens", "ids_crc32"])

    decoded = coded.mapInArrow(documents, "first_id long, last_id long, checksums array<long>, doc_id long, at long, n_tokens long, ids_crc32 long")
    same = [F.col(f"d.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ("first_id", "last_id", "checksums")]
    return (decoded.alias("d").join(starts.alias("s"), same)
            .select("doc_id", (F.col("shard_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"))


def run_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the whole ``documents`` table as token files in the shared folder, and read them back."""
    path = shared_dir(spark, "token-files", new_run_id())
    write_token_files(spark.read.parquet(f"{source_dir}/documents.parquet"), path, tokenizer_path("word_bpe_49k.json"), end_id=1)
    return read_token_files(spark, path)
