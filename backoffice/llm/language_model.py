"""Document scores under a hashed maximum-entropy language model.

Words fall into ``CLASSES`` classes: the end of a text, the most frequent words, one
each, and the rest by their last two letters.  The next word's class is predicted by
a softmax over features of the classes before it - the last one, the one before that
(skipping the last), and both together, hashed into a fixed table - and the word
within its class by its smoothed frequency.  The class model is trained on counts of
class triples, which one pass over the corpus gathers; each update sums the tasks'
gradients, scaled by the expected counts.

The words themselves then refine this distribution in two steps: by the last word, and by
the last two.  A context that was seen leaves
the share ``LEFT`` to the step before and gives the rest to the words seen after it, by
their frequency there.

All counts cover the whole training part of the corpus and grow with it.  Texts are
split once, in batches, and kept as word numbers.  A batch sends the hashes of its
words and n-grams, each once and with its count if it is learned from, in ranges of
hashes.  Where the same range of all batches meets, the counts are summed and every
batch gets the sums back.  A frequent word's n-grams are spread over all ranges.
N-grams are hashed to a few more bits than the number of training tokens has, so that
about one in 64 shares its hash at most, and sent as differences.

Missing text counts as empty and has the end of the text as its only token.  Every
input row gives a row, repeated ones too; only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import pickle
import struct
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from backoffice.session import ensure_checkpoint_dir

CLASSES = 128
FREQUENT = 63  # classes 1 to 63; the others share 64 to 127
FEATURES = 1 << 13
LEFT = (0.95, 0.5)  # for pairs and triples; best of a search on held-out text
KINDS = 3  # of counts: words, pairs, triples
BATCH_BYTES = 1 << 23


def split_words(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Distinct words, the word number at each place, and the row of each place."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = lists.flatten().dictionary_encode()
    rows = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    distinct, places = words.dictionary.to_pylist(), words.indices.to_numpy(zero_copy_only=False)
    if "" in distinct:  # white space at either end of a text
        real = places != distinct.index("")
        return distinct, places[real], rows[real]
    return distinct, places, rows


def letter_class(word: str) -> int:
    return 64 + crc32(word[-2:].encode()) % 64


def with_ends(places: np.ndarray, rows: np.ndarray, values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """For every token, ends of texts included: its row and its value; ends have 0."""
    at = np.concatenate([rows, np.arange(n)])
    order = np.argsort(at, kind="stable")
    row, now = at[order], np.concatenate([values[places], np.zeros(n, values.dtype)])[order]
    return row, now


def histories_of(now: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values two places and one place before; texts start after two ends."""
    none = np.zeros(2, now.dtype)
    last = np.concatenate([none[:1], now[:-1]])[:len(now)]
    before = np.concatenate([none, now[:-2]])[:len(now)]
    before[last == 0] = 0
    return before, last


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def grouped(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the place of each key among them; sorts keys and positions as one number if they fit."""
    position_bits = len(keys).bit_length()
    if bits + position_bits > 64:
        return np.unique(keys, return_inverse=True)
    both = np.sort(keys << np.uint64(position_bits) | np.arange(len(keys), dtype=np.uint64))
    ordered = both >> np.uint64(position_bits)
    new = np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(keys)]
    places = np.empty(len(keys), np.int64)
    places[both & np.uint64((1 << position_bits) - 1)] = np.cumsum(new) - 1
    return ordered[new], places


def features(hashes: np.ndarray, now: np.ndarray, bits: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each kind of count: the bits of its keys, the keys in order, and the place of every token's key."""
    yield 64, hashes, now
    words = hashes[now]
    before, last = histories_of(words)
    for keys in (lambda: _mixed(last + np.uint64(1)) + words, lambda: _mixed(_mixed(before + np.uint64(2)) + last) + words):  # one at a time, to save memory
        yield bits, *grouped(_mixed(_mixed(keys())) >> np.uint64(64 - bits), bits)


def to_bytes(values: np.ndarray) -> bytes:
    """Whole numbers as compressed planes: all lowest bytes, then the next ones, as many as the largest number has."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T[:width]
    return struct.pack("<BQ", width, len(values)) + pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def from_bytes(data: bytes) -> np.ndarray:
    width, n = struct.unpack_from("<BQ", data)
    planes = np.zeros((n, 8), np.uint8)
    if n:
        planes[:, :width] = np.frombuffer(pa.decompress(data[9:], width * n, codec="zstd", asbytes=True), np.uint8).reshape(width, n).T
    return planes.view("<u8").ravel()


def load_texts(data: bytes) -> tuple[list[int | None], np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of a batch: document ids, which are held out, their tokens, all word numbers, and the words' hashes in order and letter classes."""
    doc_ids, held, n_tokens, now, hashes, classes = pickle.loads(data)
    return doc_ids, held, n_tokens, from_bytes(now).astype(np.int64), np.cumsum(from_bytes(hashes), dtype=np.uint64), classes


def active_features(histories: np.ndarray) -> np.ndarray:
    """Feature numbers of class pairs: none, the last class, the class before it, and both hashed."""
    before, last = histories // CLASSES, histories % CLASSES
    both = 1 + 2 * CLASSES + histories * 2654435761 % 4294967296 % (FEATURES - 1 - 2 * CLASSES)
    return np.stack([np.zeros_like(last), 1 + last, 1 + CLASSES + before, both], axis=1)


def class_chances(histories: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Softmax over the sums of the active features' weights, a row per history."""
    logits = weights[active_features(histories)].sum(1)
    chances = np.exp(logits - logits.max(1, keepdims=True))
    return chances / chances.sum(1, keepdims=True)


def _add_rows(total: np.ndarray, at: np.ndarray, rows: np.ndarray) -> None:
    """``total[at] += rows``, with repeated positions summed."""
    order = np.argsort(at, kind="stable")
    starts = np.flatnonzero(np.diff(at[order], prepend=-1))
    total[at[order][starts]] += np.add.reduceat(rows[order], starts)


def train_classes(triples: DataFrame, rounds: int = 12) -> np.ndarray:
    """Weights of the class model from counts of class triples (``triple``, ``n``)."""

    def sums(weights: np.ndarray | None) -> np.ndarray:
        """Expected, or without weights observed, class counts of every feature."""

        def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((FEATURES, CLASSES))
            for batch in batches:
                triple, n = batch.column("triple").to_numpy(), batch.column("n").to_numpy()
                if not len(n):
                    continue
                if weights is None:
                    for features in active_features(triple // CLASSES).T:
                        np.add.at(total, (features, triple % CLASSES), n)
                else:
                    histories, position = np.unique(triple // CLASSES, return_inverse=True)
                    expected = class_chances(histories, weights) * np.bincount(position, n)[:, None]
                    for features in active_features(histories).T:
                        _add_rows(total, features, expected)
            used = np.flatnonzero(total.any(1))
            yield pa.RecordBatch.from_arrays([pa.array([used.astype("<i4").tobytes()]), pa.array([total[used].astype("<f4").tobytes()])], ["used", "sums"])

        total = np.zeros((FEATURES, CLASSES))
        for row in triples.mapInArrow(summed, "used binary, sums binary").collect():  # one table of fixed size per partition
            total[np.frombuffer(row["used"], "<i4")] += np.frombuffer(row["sums"], "<f4").reshape(-1, CLASSES)
        return total

    observed = sums(None)
    weights = np.zeros((FEATURES, CLASSES), np.float32)
    weights[0] = np.log(observed[0] + 0.5)
    for _ in range(rounds):
        expected = sums(weights)
        weights += np.clip((observed - expected) / (expected + 1.0), -1, 1.5) / 3
    return weights


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, object]]:
    for batch in batches:
        for i in range(len(batch)):
            yield {name: batch.column(name)[i].as_py() for name in batch.schema.names}


def score_documents(docs: DataFrame, held_out: Column) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    ``held_out`` is an expression on ``doc_id``; the other documents are learned from.
    ``base_score`` is the log10 probability under smoothed word frequencies alone.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Batches of texts as word numbers, 0 for the end of a text, with the hash and the letter class of every word."""
        number = TaskContext.get().partitionId() << 32
        for whole in batches:
            lengths = pc.binary_length(whole.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
            group = np.cumsum(lengths, dtype=np.int64) // BATCH_BYTES
            starts = np.flatnonzero(np.diff(group, prepend=-1))
            for start, end in zip(starts, [*starts[1:], len(whole)]):
                some = whole.slice(start, end - start)
                distinct, places, rows = split_words(some.column("text"))
                hashes = np.array([xxhash.xxh64_intdigest(w) for w in distinct], np.uint64)
                order = np.argsort(hashes)
                numbers = np.empty(len(order), np.int64)
                numbers[order] = np.arange(1, len(order) + 1)
                hashes = np.concatenate([np.zeros(1, np.uint64), hashes[order]])
                classes = np.concatenate([[0], np.array([letter_class(w) for w in distinct], np.uint8)[order]]).astype(np.uint8)
                row, now = with_ends(places, rows, numbers, len(some))
                held = some.column("held_out").to_numpy(zero_copy_only=False).astype(bool)
                texts = pickle.dumps([some.column("doc_id").to_pylist(), held, np.bincount(row, minlength=len(some)), to_bytes(now), to_bytes(np.diff(hashes, prepend=np.uint64(0))), classes])
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([texts], pa.binary())], ["batch", "texts"])
                number += 1

    texts = docs.mapInArrow(split, "batch long, texts binary").checkpoint()

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = 1 + size // BATCH_BYTES

    def cut(keys: np.ndarray, width: int, *values: np.ndarray) -> Iterator[tuple[int, bytes, *tuple[bytes, ...]]]:
        """Sorted keys and their values by range of keys, as bytes."""
        cuts = np.searchsorted(keys, np.array([(i << width) // ranges for i in range(1, ranges)], np.uint64))
        for i, (k, *others) in enumerate(zip(*(np.split(x, cuts) for x in (keys, *values)))):
            if len(k):
                yield i, to_bytes(np.diff(k, prepend=np.uint64(0))), *map(to_bytes, others)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            _, held, n_tokens, now, hashes, classes = load_texts(row["texts"])
            n = np.bincount(now[np.repeat(~held, n_tokens)], minlength=len(hashes))
            for part, *found in cut(hashes[n > 0], 64, classes[n > 0], n[n > 0]):
                yield pa.RecordBatch.from_arrays([pa.array([part]), *(pa.array([x], pa.binary()) for x in found)], ["part", "hashes", "classes", "counts"])

    def summed_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of a partition of words: tokens and kinds of every class, and the most frequent words."""
        n, kinds, top = np.zeros(CLASSES, np.int64), np.zeros(CLASSES, np.int64), []
        for _, rows in groupby(_rows(batches), itemgetter("part")):
            hashes, classes, counts = (np.concatenate(x) for x in zip(*(
                (np.cumsum(from_bytes(r["hashes"]), dtype=np.uint64), from_bytes(r["classes"]), from_bytes(r["counts"])) for r in rows)))
            words, first, places = np.unique(hashes, return_index=True, return_inverse=True)
            of, count = classes[first].astype(np.int64), np.bincount(places, counts).astype(np.int64)
            n += np.bincount(of, count, CLASSES).astype(np.int64)
            kinds += np.bincount(of, minlength=CLASSES)
            some = np.flatnonzero(of > 0)
            if len(some) > FREQUENT:
                some = some[count[some] >= np.partition(count[some], -FREQUENT)[-FREQUENT]]
            top = sorted([*top, *zip((-count[some]).tolist(), words.view(np.int64)[some].tolist(), of[some].tolist())])[:FREQUENT]
        rows = [(None, c, int(n[c]), int(kinds[c])) for c in np.flatnonzero(kinds).tolist()] + [(word, c, -less, 1) for less, word, c in top]
        for word, c, count, kind in rows:
            yield pa.RecordBatch.from_arrays([pa.array([word], pa.int64()), pa.array([c], pa.int32()), pa.array([count]), pa.array([kind])], ["word", "class", "n", "kinds"])

    # Up to 191 rows per partition.
    found = (texts.mapInArrow(counted, "part long, hashes binary, classes binary, counts binary").repartition("part").sortWithinPartitions("part")
             .mapInArrow(summed_up, "word long, class int, n long, kinds long").collect())
    classes_of = [r for r in found if r["word"] is None]
    tokens, kinds = sum(r["n"] for r in classes_of), sum(r["kinds"] for r in classes_of)
    top = sorted((r for r in found if r["word"] is not None), key=lambda r: (-r["n"], r["word"]))[:FREQUENT]
    frequent = [r["word"] for r in top]
    # Words within their class; a class keeps one count for words it has not seen.
    class_total = np.ones(CLASSES)
    for sign, rows in ((1, classes_of), (-1, top)):
        for r in rows:
            class_total[r["class"]] += sign * (r["n"] + r["kinds"])
    bits = min(64, 6 + max(24, int(tokens).bit_length()))

    def with_frequent(hashes: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Classes of words, the most frequent ones' own included."""
        classes = classes.astype(np.int64)
        for number, word in enumerate(frequent, 1):
            classes[hashes.view(np.int64) == word] = number
        classes[0] = 0
        return classes

    def triples_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES**3, np.int64)
        for row in _rows(batches):
            _, held, n_tokens, now, hashes, classes = load_texts(row["texts"])
            own = with_frequent(hashes, classes)[now]
            before, last = histories_of(own)
            triples = (before * CLASSES + last) * CLASSES + own
            total += np.bincount(triples[np.repeat(~held, n_tokens)], minlength=CLASSES**3)
        parts = [to_bytes(part) for part in np.split(total, 8)]
        yield pa.RecordBatch.from_arrays([pa.array(range(8), pa.int64()), pa.array(parts, pa.binary())], ["part", "counts"])

    def triples_summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, rows in groupby(_rows(batches), itemgetter("part")):
            total = np.zeros(CLASSES**3 // 8, np.int64)
            for row in rows:
                total += from_bytes(row["counts"]).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([to_bytes(total)], pa.binary())], ["part", "counts"])

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            total = from_bytes(row["counts"]).astype(np.int64)
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(seen + row["part"] * len(total)), pa.array(total[seen])], ["triple", "n"])

    triples = (texts.mapInArrow(triples_of, "part long, counts binary").repartition(8, "part").sortWithinPartitions("part")
               .mapInArrow(triples_summed, "part long, counts binary").repartitionByRange(8, "part").checkpoint().mapInArrow(unpacked, "triple long, n long"))
    weights = spark.sparkContext.broadcast(train_classes(triples))

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The hashes of each batch with their training counts, by kind and range."""
        for row in _rows(batches):
            _, held, n_tokens, now, hashes, _ = load_texts(row["texts"])
            learned = np.repeat(~held, n_tokens)
            for kind, (width, keys, places) in enumerate(features(hashes, now, bits)):
                n = np.bincount(places, learned, len(keys)).astype(np.int64)
                part, k, c = zip(*cut(keys, width, n))
                yield pa.RecordBatch.from_arrays([pa.array([row["batch"]] * len(part)), pa.array([kind * ranges + i for i in part]), pa.array(k, pa.binary()), pa.array(c, pa.binary())],
                                                 ["batch", "part", "hashes", "counts"])

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The sum over all batches for every hash a batch sent."""
        for part, rows in groupby(_rows(batches), itemgetter("part")):
            numbers, hashes, counts = zip(*((r["batch"], np.cumsum(from_bytes(r["hashes"]), dtype=np.uint64), from_bytes(r["counts"])) for r in rows))
            cuts = np.cumsum([len(h) for h in hashes])[:-1]
            keys, places = grouped(np.concatenate(hashes), 64 if part < ranges else bits)
            sums = np.bincount(places, np.concatenate(counts), len(keys)).astype(np.int64)
            for number, own in zip(numbers, np.split(places, cuts)):
                yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([part]), pa.array([to_bytes(sums[own])], pa.binary())], ["batch", "part", "texts"])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        histories = np.arange(CLASSES**2)
        chances = np.concatenate([class_chances(h, weights.value) for h in np.split(histories, 64)]).astype(np.float32).ravel()
        for _, rows in groupby(_rows(batches), itemgetter("batch")):
            doc_ids, held, n_tokens, now, hashes, classes = load_texts(next(rows)["texts"])
            sums: list[list[np.ndarray]] = [[] for _ in range(KINDS)]
            for row in rows:
                sums[row["part"] // ranges].append(from_bytes(row["texts"]))
            n, *found = (np.concatenate(kept).astype(np.float64)[places] for kept, (_, _, places) in zip(sums, features(hashes, now, bits)))
            own = with_frequent(hashes, classes)[now]
            before, last = histories_of(own)
            chance = chances[(before * CLASSES + last) * CLASSES + own] * np.where(own < 64, 1.0, (n + 1) / class_total[own])
            # A pair's context was counted as a word, a triple's as a pair; texts start after an end.
            ends = n[now == 0][0]
            start = np.concatenate([[True], now[:-1] == 0])
            contexts = [np.where(start, ends, np.roll(x, 1)) for x in (n, found[0])]
            for left, seen, context in zip(LEFT, found, contexts):
                chance = np.where(context > 0, (1 - left) * seen / np.maximum(context, 1) + left * chance, chance)
            row = np.repeat(np.arange(len(n_tokens)), n_tokens)
            known, base, score = (np.bincount(row, x, len(n_tokens)) for x in (n > 0, np.log10((n + 1) / (tokens + kinds + 1)), np.log10(chance)))
            yield pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(held), pa.array(n_tokens, pa.int64()), pa.array(known.astype(np.int64)),
                                              pa.array(np.full(len(held), tokens, np.int64)), pa.array(base), pa.array(score)],
                                             ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    sums = (texts.mapInArrow(sent, "batch long, part long, hashes binary, counts binary")
            .repartition("part").sortWithinPartitions("part")
            .mapInArrow(answered, "batch long, part long, texts binary"))
    return (texts.select("batch", F.lit(-1).cast("long").alias("part"), "texts").unionByName(sums)
            .repartition("batch").sortWithinPartitions("batch", "part")
            .mapInArrow(scored, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"))


def run_score_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score the whole ``documents`` table; a seventh of it, by ``doc_id`` hash, is held out."""
    return score_documents(spark.read.parquet(f"{source_dir}/documents.parquet"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
