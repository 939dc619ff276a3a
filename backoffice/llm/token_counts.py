"""Token counts per document, from one count per distinct pre-token.

A pre-token here is a word with the white space before it: byte-level tokenizers
never join pieces across the place where white space begins.  Tasks count the
pre-tokens of their documents and send them to buckets by hash; the task that
gets a bucket runs the tokenizer once for each distinct pre-token, keeps only the
number of pieces, and multiplies it by the documents' frequencies.  Token ids of
documents are never built.

A pre-token that many documents of a batch share goes to another bucket for each
batch, so that no bucket collects one word of the whole corpus; it is then counted
once in each of those buckets.

Missing text counts as empty.  Every input row gives a row, repeated ones too;
only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backoffice.llm.row_sums import BATCH_ROWS, sum_parts
from backoffice.llm.word_ids import tokenizer_path

# White space as Unicode defines it
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_PRE_TOKEN = re.compile(f"[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
_COMMON = 64  # a pre-token in more than one of so many documents is common
_PART = pa.schema([("term", pa.string()), ("rows", pa.list_(pa.int32())), ("times", pa.list_(pa.int32()))])


def frequencies(texts: list[str | None]) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pre-tokens, and for each pair of pre-token and row, in order: both positions and the count."""
    found = [_PRE_TOKEN.findall(text or "") for text in texts]
    terms = pa.array([term for words in found for term in words], pa.string()).dictionary_encode()
    row = np.repeat(np.arange(len(texts)), [len(words) for words in found])
    pairs, times = np.unique(terms.indices.to_numpy(zero_copy_only=False).astype(np.int64) * len(texts) + row, return_counts=True)
    return terms.dictionary, pairs // max(1, len(texts)), pairs % max(1, len(texts)), times


def bucket_parts(texts: list[str | None], buckets: int, salt: int) -> Iterator[tuple[int, bytes]]:
    """The texts' pre-token frequencies by bucket, as compressed Arrow streams."""
    terms, term, row, times = frequencies(texts)
    sizes = np.bincount(term, minlength=len(terms))
    bucket = np.fromiter((zlib.crc32(t.encode()) for t in terms.to_pylist()), np.int64, len(terms))
    bucket = (bucket + np.where(sizes * _COMMON > len(texts), salt, 0)) % buckets
    order = np.argsort(bucket[term], kind="stable")
    by_bucket = np.argsort(bucket, kind="stable")
    ends = pa.array(np.concatenate([[0], np.cumsum(sizes[by_bucket])]).astype(np.int32))
    lists = [pa.ListArray.from_arrays(ends, pa.array(x[order].astype(np.int32))) for x in (row, times)]
    whole = pa.RecordBatch.from_arrays([terms.take(pa.array(by_bucket)), *lists], schema=_PART)
    edges = np.searchsorted(bucket[by_bucket], np.arange(buckets + 1))
    for number in np.flatnonzero(np.diff(edges)):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, _PART, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(whole.slice(edges[number], edges[number + 1] - edges[number]))
        yield int(number), sink.getvalue().to_pybytes()


def count_tokens(docs: DataFrame, tokenizer: str, max_tokens: int = 1024) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row, without added begin and end tokens."""
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts_type = "bucket int, batch long, part binary, doc_ids array<long>, n_bytes array<long>"
    counts_type = "batch long, rows array<int>, n_tokens array<long>, doc_ids array<long>, n_bytes array<long>"

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Frequencies by bucket, and one part with the rows' own columns."""
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for start in range(0, len(batch), BATCH_ROWS):
                some = batch.slice(start, BATCH_ROWS)
                texts = some.column("text").to_pylist()
                rows = [(bucket, number, part, None, None) for bucket, part in bucket_parts(texts, buckets, number % buckets + number // buckets)]
                rows.append((number % buckets, number, None, some.column("doc_id").to_pylist(), [len((t or "").encode()) for t in texts]))
                types = (pa.int32(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 ["bucket", "batch", "part", "doc_ids", "n_bytes"])
                number += 1

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pieces of each distinct pre-token, summed by row."""
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        encode, pieces = Tokenizer.from_file(tokenizer).encode_batch, {}
        for batch in batches:
            rows = []
            for part in batch.to_pylist():
                if part["part"] is None:
                    n = len(part["doc_ids"])
                    rows.append((part["batch"], np.arange(n), np.zeros(n, np.int64), part["doc_ids"], part["n_bytes"]))
                    continue
                table = pa.ipc.open_stream(part["part"]).read_next_batch()
                terms = table.column("term").to_pylist()
                new = [t for t in terms if t not in pieces]
                pieces.update(zip(new, (len(e) for e in encode(new, add_special_tokens=False))))
                each = np.repeat([pieces[t] for t in terms], np.diff(table.column("rows").offsets))
                sums = np.bincount(table.column("rows").flatten(), each * table.column("times").flatten().to_numpy())
                hit = np.flatnonzero(sums)
                rows.append((part["batch"], hit, sums[hit].astype(np.int64), None, None))
            if rows:
                types = (pa.int64(), pa.list_(pa.int32()), *[pa.list_(pa.int64())] * 3)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 ["batch", "rows", "n_tokens", "doc_ids", "n_bytes"])

    counts = (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(counted, parts_type)
              .repartition("bucket").mapInArrow(summed, counts_type))
    return (sum_parts(counts, {"doc_ids": "long", "n_bytes": "long"}, {"n_tokens": "long"})
            .select(F.col("doc_ids").alias("doc_id"), "n_bytes", "n_tokens", (F.col("n_tokens") > max_tokens).alias("over_limit")))


def run_count_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts of the whole ``documents`` table."""
    return count_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer_path("byte_bpe_50k.json"))
