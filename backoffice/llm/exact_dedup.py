"""Exact duplicates: one owner per distinct text, found in compressed radix tries.

Texts are equal when they are identical after lower-casing A-Z.  Each task first
inserts the texts of its own input into a trie and passes on one copy of each,
with the best owner and the number of rows, so a text that makes up a third of
the table crosses the network once per task.  The copies are then partitioned by
length and content hash, and a second trie per task compares full byte strings
and keeps the owner at the text's terminal node.  A trie that outgrows its memory
writes its largest subtree to a scratch file, which is handled after the rest.

Missing text counts as empty.  Every input row gives a row; rows that repeat a
``doc_id`` with the same text are alike.  A row without ``doc_id`` counts, but owns
a text only if no row with an id has it.  Other columns of the input are ignored.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MEMORY_BYTES = 64 << 20


def _shared(label: bytes, text: bytes, at: int) -> int:
    """Length of the common prefix of ``label`` and ``text[at:]``."""
    if text.startswith(label, at):
        return len(label)
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[low:middle], at + low):
            low = middle
        else:
            high = middle - 1
    return low


class _Node:
    __slots__ = ("label", "children", "owner", "rows")

    def __init__(self, label: bytes, owner: int | None = None, rows: int = 0):
        self.label, self.owner, self.rows = label, owner, rows
        self.children: dict[int, _Node] = {}

    def texts(self, before: bytes = b"") -> Iterator[tuple[bytes, int | None, int]]:
        waiting = [(self, before)]
        while waiting:
            node, before = waiting.pop()
            text = before + node.label
            if node.rows:
                yield text, node.owner, node.rows
            waiting += [(child, text) for child in node.children.values()]

    def size(self) -> int:
        total, waiting = 0, [self]
        while waiting:
            node = waiting.pop()
            total += len(node.label)
            waiting += node.children.values()
        return total


class OwnerTrie:
    """Compressed radix trie from byte strings to their best owner and number of rows."""

    def __init__(self, better: Callable[[int, int], int], memory_bytes: int = MEMORY_BYTES):
        self.better, self.memory_bytes, self.held = better, memory_bytes, 0
        self.root = _Node(b"")
        self.spilled: list[tuple[bytes, tempfile._TemporaryFileWrapper]] = []

    def add(self, text: bytes, owner: int | None, rows: int = 1) -> None:
        for prefix, file in self.spilled:
            if text.startswith(prefix):
                pickle.dump((text, owner, rows), file)
                return
        node, at = self.root, 0
        while at < len(text):
            child = node.children.get(text[at])
            if child is None:
                node.children[text[at]] = _Node(text[at:], owner, rows)
                self.held += len(text) - at
                return
            shared = _shared(child.label, text, at)
            if shared < len(child.label):
                fork = _Node(child.label[:shared])
                child.label = child.label[shared:]
                fork.children[child.label[0]] = child
                node.children[text[at]] = child = fork
            node, at = child, at + shared
        node.owner = owner if node.owner is None else node.owner if owner is None else self.better(node.owner, owner)
        node.rows += rows

    def full(self) -> bool:
        return self.held > self.memory_bytes

    def spill(self) -> None:
        """Move the largest subtree below the first fork to a scratch file of its own."""
        above, node = b"", self.root
        while len(node.children) == 1 and (not node.rows or node is self.root):
            node = next(iter(node.children.values()))
            above += node.label
        if not node.children:  # a single text
            return
        largest = max(node.children.values(), key=_Node.size)
        file = tempfile.TemporaryFile()
        for entry in largest.texts(above):
            pickle.dump(entry, file)
        self.held -= largest.size()
        del node.children[largest.label[0]]
        self.spilled.append((above + largest.label[:1], file))

    def texts(self) -> Iterator[tuple[bytes, int | None, int]]:
        """Every distinct text once, with its owner and rows; the trie is used up."""
        yield from self.root.texts()
        self.root = _Node(b"")
        for _, file in self.spilled:
            inner = OwnerTrie(self.better, self.memory_bytes)
            file.seek(0)
            while True:
                try:
                    inner.add(*pickle.load(file))
                except EOFError:
                    break
                if inner.full():
                    inner.spill()
            file.close()
            yield from inner.texts()


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        digests = [hashlib.sha256((t or b"").lower()).hexdigest() for t in texts]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(digests, pa.string())], ["doc_id", "text_sha256"])


def _batches(rows: Iterator[tuple], schema: pa.Schema, max_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Arrow batches of about ``max_bytes``; the last field of a row is its text."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[-1] or b"") + 64
        if size > max_bytes:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def duplicate_owners(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep`` says which ``doc_id`` of equal texts stays, the ``smallest`` or the
    ``largest``; ``text_sha256`` is the hash of the lower-cased text.
    """
    better = {"smallest": min, "largest": max}[keep]
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    first = pa.schema([("size", pa.int64()), ("text_sha256", pa.string()), ("owner", pa.int64()), ("rows", pa.int64()), ("text", pa.binary())])
    second = pa.schema([("text_sha256", pa.string()), ("keep_id", pa.int64()), ("group_size", pa.int64())])

    def own_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def copies() -> Iterator[tuple]:
            trie = OwnerTrie(better)
            for batch in batches:
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist()):
                    trie.add((text or b"").lower(), doc_id)
                    if trie.full():
                        yield from trie.texts()
                        trie = OwnerTrie(better)
            yield from trie.texts()

        yield from _batches(((len(t), hashlib.sha256(t).hexdigest(), o, n, t) for t, o, n in copies()), first)

    def owners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = OwnerTrie(better)
        for batch in batches:
            for text, owner, rows in zip(*(batch.column(c).to_pylist() for c in ("text", "owner", "rows"))):
                trie.add(text, owner, rows)
                if trie.full():
                    trie.spill()
        found = ((hashlib.sha256(t).hexdigest(), o, n) for t, o, n in trie.texts())
        yield from _batches((row + (None,) for row in found), second)

    groups = (docs.mapInArrow(own_copies, "size long, text_sha256 string, owner long, rows long, text binary")
              .repartition("size", "text_sha256")
              .mapInArrow(owners, "text_sha256 string, keep_id long, group_size long"))
    return (docs.mapInArrow(_digests, "doc_id long, text_sha256 string").join(groups, "text_sha256")
            .select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"))


def run_duplicate_owners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact duplicates of the whole ``documents`` table; the largest ``doc_id`` stays."""
    return duplicate_owners(spark.read.parquet(f"{source_dir}/documents.parquet"), keep="largest")
