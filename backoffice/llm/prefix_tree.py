"""The tree of beginnings that conversations share, with what could be saved by processing each only once.

A node stands for a distinct sequence of first turns, the root for the empty one;
its members are the conversations that start with it.  Distinct turns are numbered
(the dictionary), a conversation becomes the list of its turns' numbers, and the
lists are sorted into ranges.  Each range is worked through in blocks of bounded size,
every block in a ternary search tree of its own.  Only nodes on the border between
two blocks occur in both, so only those are merged afterwards.

Blocks can be added up because each knows how much of its first and last
conversation it shares with the blocks beside it: a node is new only in the first
block that has it, and a leaf only in the last.  A hot conversation, copied any
number of times, is split by ``conv_id`` and takes one tree path per block.

Turns go by ``turn``, missing ones first, and then by a hash of role and text; a missing
role or text reads as empty, and repeated rows are turns of their own.  Rows without
``conv_id`` belong to no conversation and are left out.  Without conversations there
is no tree and the result is empty.  Turns are told apart by SHA-256.  The turn
numbers of one conversation, 8 bytes each, must fit in the memory of a task.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backoffice.session import ensure_checkpoint_dir

BLOCK_TURNS = 200_000
WORD = r"[^\x20\x09-\x0D]+"
_NODE = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("key", pa.binary()), ("parent_key", pa.binary()), ("conv_id", pa.int64()),
                   ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
                   ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends", pa.binary())])
_NODE_TYPES = ("shard int, block int, key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
               "n_children long, n_leaves long, saved_tokens long, ends binary")
_SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


@dataclass
class Copies:
    """Conversations with the same turns."""

    turns: np.ndarray
    words: np.ndarray
    conv_ids: list[int] = field(default_factory=list)


class TernaryTree:
    """A ternary search tree over turn numbers; the nodes' numbers grow from the root to the leaves."""

    def __init__(self) -> None:
        self.turn, self.low, self.equal, self.high = [0], [-1], [-1], [-1]
        self.parent, self.depth, self.words = [-1], [0], [0]
        self.members, self.first = [0], [None]
        self.ends: dict[int, list[int]] = {}

    def _new(self, turn: int, parent: int, words: int) -> int:
        for column, value in ((self.turn, turn), (self.low, -1), (self.equal, -1), (self.high, -1), (self.parent, parent),
                              (self.depth, self.depth[parent] + 1), (self.words, words), (self.members, 0), (self.first, None)):
            column.append(value)
        return len(self.turn) - 1

    def _child(self, parent: int, turn: int, words: int) -> int:
        branch, at = self.equal, parent
        while branch[at] >= 0:
            at = branch[at]
            if turn == self.turn[at]:
                return at
            branch = self.low if turn < self.turn[at] else self.high
        branch[at] = self._new(turn, parent, words)
        return branch[at]

    def insert(self, copies: Copies) -> int:
        """Add conversations; returns the node where they end."""
        node, n, first = 0, len(copies.conv_ids), min(copies.conv_ids)
        path = [0]
        for turn, words in zip(copies.turns.tolist(), copies.words.tolist()):
            node = self._child(node, turn, words)
            path.append(node)
        for at in path:
            self.members[at] += n
            self.first[at] = first if self.first[at] is None else min(first, self.first[at])
        self.ends[node] = copies.conv_ids
        return node

    def path(self, node: int) -> list[int]:
        """The nodes from the root to this one."""
        found = []
        while node >= 0:
            found.append(node)
            node = self.parent[node]
        return found[::-1]


def medians_first(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of every span before its halves, so that sorted rows give a balanced tree."""
    spans = deque([(0, n)])
    while spans:
        start, end = spans.popleft()
        if start < end:
            middle = (start + end) // 2
            yield middle
            spans += [(start, middle), (middle + 1, end)]


def shared_turns(a: np.ndarray, b: np.ndarray) -> int:
    """How many first turns two conversations share."""
    n = min(len(a), len(b))
    different = np.flatnonzero(a[:n] != b[:n])
    return int(different[0]) if len(different) else n


def block_nodes(rows: list[Copies], before: int, after: int) -> dict[str, list]:
    """The nodes of a sorted block of distinct conversations.

    ``before`` is the number of turns that the first one shares with the block before,
    ``after`` the number that the last one shares with the block after; -1 without one.
    """
    tree = TernaryTree()
    end_of = {i: tree.insert(rows[i]) for i in medians_first(len(rows))}
    left, right = tree.path(end_of[0])[:before + 1], tree.path(end_of[len(rows) - 1])
    key_of: dict[int, bytes] = {}
    for path in (left, right[:after + 1]):
        key = b""
        for node in path:
            key = hashlib.blake2b(key + tree.turn[node].to_bytes(8, "little", signed=True), digest_size=16).digest()
            key_of[node] = key
    known, goes_on = set(left), right[-1] if after == len(right) - 1 else None

    size = len(tree.turn)
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node in range(size - 1, -1, -1):
        new = node not in known
        leaves[node] += tree.equal[node] < 0 and node != goes_on
        saved[node] += (tree.members[node] - new) * tree.words[node]
        if node:
            parent = tree.parent[node]
            children[parent] += new
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]

    def parent_first(node: int) -> int | None:
        parent = tree.parent[node]
        return None if parent < 0 or parent in key_of else tree.first[parent]

    nodes = range(size)
    ends = [",".join(map(str, tree.ends.get(i, ()))).encode() for i in nodes]
    return {"key": [key_of.get(i) for i in nodes], "parent_key": [key_of.get(tree.parent[i]) for i in nodes], "conv_id": tree.first,
            "depth": tree.depth, "parent_conv_id": [parent_first(i) for i in nodes], "n_convs": tree.members, "n_children": children,
            "n_leaves": leaves, "saved_tokens": saved,
            "ends": [text if i in key_of else hashlib.sha256(text).digest() for i, text in enumerate(ends)]}


def _distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Copies]]:
    """Neighbouring rows with equal turns, put together."""
    shard, copies = 0, None
    for batch in batches:
        shards, conv_ids = batch.column("shard").to_pylist(), batch.column("conv_id").to_pylist()
        for i, conv_id in enumerate(conv_ids):
            turns = batch.column("turns")[i].values.to_numpy()
            if copies is None or not np.array_equal(turns, copies.turns):
                if copies:
                    yield shard, copies
                shard, copies = shards[i], Copies(turns, batch.column("words")[i].values.to_numpy())
            copies.conv_ids.append(conv_id)
    if copies:
        yield shard, copies


def _sequences(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id``, the numbers of its ``turns`` in order, and the ``words`` of each."""
    role, text = F.coalesce(F.col("role"), F.lit("")), F.coalesce(F.col("text"), F.lit(""))
    said = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long"), F.col("turn").alias("at"), F.xxhash64(role, text).alias("tie"), F.regexp_count(text, F.lit(WORD)).alias("words"),
        F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)).alias("digest"))
    dictionary = said.select("digest").distinct().withColumn("number", F.monotonically_increasing_id()).checkpoint()
    placed = said.join(dictionary, "digest").select("conv_id", F.struct("at", "tie", "number", "words").alias("said"))
    if conversations is not None:
        placed = placed.unionByName(conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    ordered = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    return ordered.select("conv_id", F.col("said.number").alias("turns"), F.col("said.words").cast("array<long>").alias("words"))


def _shared(a: Column, b: Column) -> Column:
    """How many first elements two arrays share; null if one is missing."""
    same = F.zip_with(a, b, lambda x, y: x.eqNullSafe(y))
    different = F.array_position(same, False)
    return F.when(different == 0, F.size(same)).otherwise(different - 1)


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree: ``conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens, ends_sha256``.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations``, if given, has the
    ``conv_id`` of conversations that count even if they have no turns.  A node is named
    by its smallest member and its depth.  ``n_leaves`` and ``saved_tokens`` are about its
    whole subtree: the childless nodes, and the words of each node's last turn times the
    members beyond the first.  ``ends_sha256`` is the hash of the ids of the conversations
    that end at the node, in ascending order and joined by commas.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    ranges = (_sequences(turns, conversations).repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
              .withColumn("shard", F.spark_partition_id()).checkpoint())
    # One row per range: its first and last conversation.
    edges = ranges.groupBy("shard").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
    last_before = F.lag("last").over(Window.orderBy("shard"))
    borders = sorted((r.shard, -1 if r.shared is None else r.shared) for r in edges.select("shard", _shared(last_before, F.col("first")).alias("shared")).collect())
    before_shard = dict(borders)
    after_shard = {shard: shared for (shard, _), (_, shared) in zip(borders, [*borders[1:], (None, -1)])}

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, held, size, before = 0, 0, [], 0, -1

        def nodes(after: int) -> pa.RecordBatch:
            found = block_nodes(held, before, after)
            n = len(found["depth"])
            return pa.RecordBatch.from_pydict({"shard": [shard] * n, "block": [block] * n} | found, _NODE)

        for shard, copies in _distinct(batches):
            if not held:
                before = before_shard[shard]
            elif size >= BLOCK_TURNS:
                after = shared_turns(held[-1].turns, copies.turns)
                yield nodes(after)
                block, held, size, before = block + 1, [], 0, after
            held.append(copies)
            size += len(copies.turns) + len(copies.conv_ids)
        if held:
            yield nodes(after_shard[shard])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Add up the rows of each border node, which follow each other in the order of their blocks."""
        node, ends = None, None
        for batch in batches:
            merged = []
            for row in batch.to_pylist():
                if node and row["key"] == node["key"]:
                    node |= {name: node[name] + row[name] for name in _SUMS} | {"conv_id": min(node["conv_id"], row["conv_id"])}
                    ends.update(b"," if node["ends"] and row["ends"] else b"")
                    node["ends"] = node["ends"] or row["ends"]
                else:
                    if node:
                        merged.append(node | {"ends": ends.digest()})
                    node, ends = row, hashlib.sha256()
                ends.update(row["ends"])
            yield pa.RecordBatch.from_pylist(merged, _NODE)
        if node:
            yield pa.RecordBatch.from_pylist([node | {"ends": ends.digest()}], _NODE)

    nodes = ranges.mapInArrow(grow, _NODE_TYPES).checkpoint()
    border = (nodes.where("key IS NOT NULL").repartition("key").sortWithinPartitions("key", "shard", "block")
              .mapInArrow(merge, _NODE_TYPES).checkpoint())
    parents = border.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("border_parent"))
    return (nodes.where("key IS NULL").unionByName(border).join(parents, "parent_key", "left")
            .select("conv_id", "depth", F.coalesce("parent_conv_id", "border_parent").alias("parent_conv_id"), *_SUMS,
                    F.lower(F.hex("ends")).alias("ends_sha256")))
