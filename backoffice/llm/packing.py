"""Packing of tokenized documents into sequences of fixed capacity.

Documents longer than a sequence are cut into full pieces and a rest.  Which
lengths share a sequence is decided on the number of pieces per length alone: at
most ``capacity`` numbers, however large the corpus.  For the longest length left,
the plan looks for one, two or three available lengths that fill its gap exactly;
if there are none it takes the best fit and tries again with the smaller gap.  Each
combination is used as often as its lengths last.  Spark then numbers the pieces
of each length and gives every piece the place that the plan has for its number.

Missing text counts as empty and still takes a place for its end token.  Every
input row is packed, repeated ones too; only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from backoffice.llm.word_ids import tokenizer_path, word_ids
from backoffice.session import ensure_checkpoint_dir

PIECE_TYPES = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, task_rank long"


def exact_fill(available: np.ndarray, gap: int) -> tuple[int, ...] | None:
    """One, two or three available lengths that add up to ``gap``; long ones first, to keep short ones for later."""
    if available[gap]:
        return (gap,)

    def pair(total: int) -> tuple[int, int] | None:
        short = np.arange(1, total // 2 + 1)
        fits = (available[short] > 0) & (available[total - short] > (short * 2 == total))
        return (total - int(short[fits][-1]), int(short[fits][-1])) if fits.any() else None

    if found := pair(gap):
        return found
    for longest in np.flatnonzero(available[:gap - 1])[::-1]:
        if longest * 3 < gap:
            return None
        available[longest] -= 1
        rest = pair(gap - int(longest))
        available[longest] += 1
        if rest:
            return (int(longest), *rest)
    return None


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths that share a sequence, and how many sequences hold each."""
    available = np.zeros(capacity + 1, np.int64)
    for length, count in counts.items():
        available[length] = count
    plan = []
    for longest in range(capacity, 0, -1):
        while available[longest]:
            chosen, gap = [longest], capacity - longest
            available[longest] -= 1
            while gap and available[1:gap + 1].any():
                fill = exact_fill(available, gap) or (int(np.flatnonzero(available[:gap + 1])[-1]),)
                for length in fill:
                    available[length] -= 1
                    gap -= length
                chosen += fill
            needed = Counter(chosen)
            more = int(min(available[length] // times for length, times in needed.items()))
            for length, times in needed.items():
                available[length] -= more * times
            plan.append((tuple(chosen), more + 1))
    return plan


def plan_places(plan: list[tuple[tuple[int, ...], int]]) -> list[tuple[int, int, int, int, int]]:
    """For runs of pieces of one length: length, first number, last number, first sequence, offset in the sequence."""
    places, sequence, used = [], 0, defaultdict(int)
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            places.append((length, used[length], used[length] + times - 1, sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return places


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of at most ``capacity`` ids, numbered per length within each task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = word_ids(tokenizer), TaskContext.get().partitionId(), Counter()
        end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity
        for batch in batches:
            rows, doc_ids = [], iter(batch.column("doc_id").to_pylist())
            texts = (ids for some, ends in encoder.encode(batch.column("text")) for ids in np.split(some, ends[:-1]))
            for ids, doc_id in zip(texts, doc_ids):
                ids = ids.tobytes() + end
                for piece, at in enumerate(range(0, len(ids), step)):
                    part = ids[at:at + step]
                    length = len(part) // 4
                    rows.append((doc_id, piece, at // 4, length, zlib.crc32(part), task, seen[length]))
                    seen[length] += 1
            if rows:
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                                 [x.split()[0] for x in PIECE_TYPES.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, PIECE_TYPES)


def pack(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    pieces = token_pieces(docs, tokenizer, capacity, end_id).checkpoint()  # fixes each piece's number
    per_task = pieces.groupBy("length", "task").agg(F.count(F.lit(1)).alias("pieces"))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("length", "task", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    counts = {r["length"]: r["pieces"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("pieces")).collect()}
    places = spark.createDataFrame(plan_places(packing_plan(counts, capacity)),
                                   "length long, first long, last long, first_sequence long, offset long")
    numbered = pieces.join(before, ["length", "task"]).withColumn("number", F.col("before") + F.col("task_rank"))
    # The places depend on the number of lengths, not of documents, so they fit a broadcast.
    return (numbered.join(F.broadcast(places), "length").where("number BETWEEN first AND last")
            .select("doc_id", "piece", "start", "length", "ids_crc32",
                    (F.col("first_sequence") + F.col("number") - F.col("first")).alias("sequence_id"), "offset"))


def run_pack(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole ``documents`` table in sequences of at most 2048 tokens."""
    return pack(spark.read.parquet(f"{source_dir}/documents.parquet"), tokenizer_path("word_bpe_49k.json"))
