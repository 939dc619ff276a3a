"""Adaptive range coder for token ids, run over many blocks at once.

An id stream is cut into blocks of ``BLOCK`` ids.  Every block starts from an
empty context, so each can be read alone, and all blocks of a shard move forward
together, one id at a time, with numpy arrays that hold one value per block.

Two contexts predict the next id: the last two ids and the last id, each by what
followed it before.  The one with the better record in the block is chosen; its
record, kept apart for agreeing and differing predictions, gives the probability
with which a hit is coded.  Ids that were not predicted are coded by their
frequency in the shard (order 0), which is stored with it.
"""

from __future__ import annotations

import zlib

import numpy as np

BLOCK = 2048
_SLOTS = 512
_BITS = 16
_TOTAL = 1 << _BITS
_LOW = np.uint64(1 << 32)  # a range below this takes in another 16 bits
_MASK = np.uint64((1 << 32) - 1)
_16, _32 = np.uint64(16), np.uint64(32)


class _Contexts:
    """What each block has seen so far, and how good its predictions were."""

    def __init__(self, blocks: int):
        self.bases = np.arange(blocks) * _SLOTS
        self.states = np.arange(blocks) * 2
        self.tables = np.zeros((2, blocks * _SLOTS), np.uint16)  # by the last two ids, by the last id
        self.hits = np.full((2, blocks), _TOTAL // 8, np.int32)
        self.chances = np.full(2 * blocks, _TOTAL // 8, np.int32)
        self.last = np.zeros(blocks, np.uint32)
        self.before = np.zeros(blocks, np.uint32)

    def predict(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """For the first ``n`` blocks: the predicted rank and the chance of a hit out of 65,536."""
        base, last = self.bases[:n], self.last[:n]
        self.at = (base + ((self.before[:n] * 40503 + last * 2654435761 >> 9) & _SLOTS - 1), base + (last & _SLOTS - 1))
        self.guesses = tuple(table.take(at) for table, at in zip(self.tables, self.at))
        two, one = self.guesses
        self.state = self.states[:n] + (two == one)
        self.chance = self.chances.take(self.state)
        return np.where(self.hits[0, :n] >= self.hits[1, :n], two, one), self.chance

    def update(self, n: int, ranks: np.ndarray, hit: np.ndarray) -> None:
        self.chances[self.state] = self.chance + (hit * np.int32(_TOTAL - 128) + 64 - self.chance >> 5)
        for table, at, guess, hits in zip(self.tables, self.at, self.guesses, self.hits):
            hits[:n] += (guess == ranks) * np.int32(_TOTAL) - hits[:n] >> 4
            table[at] = ranks
        self.before[:n] = self.last[:n]
        self.last[:n] = ranks


def _frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts scaled to a sum of 65,536, none below 1."""
    scaled = np.maximum(1, counts * (_TOTAL - len(counts)) // counts.sum())
    scaled[np.argmax(scaled)] += _TOTAL - scaled.sum()
    return scaled


def _lengths(total: int) -> np.ndarray:
    return np.minimum(BLOCK, total - np.arange(0, total, BLOCK))


def encode(ids: np.ndarray) -> dict[str, object]:
    """Code a stream of ids: its order-0 table and one checksummed byte string per block.

    A stream may hold up to 65,536 different ids.
    """
    counts = np.bincount(ids)
    symbols = np.flatnonzero(counts)
    if len(symbols) > _TOTAL:
        raise ValueError("too many different ids in one stream; split it")
    if not len(ids):
        return {"total": 0, "symbols": b"", "frequencies": b"", "blocks": [], "checksums": []}
    frequencies = _frequencies(counts[symbols]).astype(np.uint64)
    starts = np.cumsum(frequencies) - frequencies
    lengths = _lengths(len(ids))
    rank_of = np.zeros(len(counts), np.uint16)
    rank_of[symbols] = np.arange(len(symbols))
    padded = np.zeros(len(lengths) * BLOCK, np.uint16)
    padded[:len(ids)] = rank_of[ids]
    columns = np.ascontiguousarray(padded.reshape(-1, BLOCK).T)

    blocks = len(lengths)
    contexts, every = _Contexts(blocks), np.arange(blocks)
    low, size = np.zeros(blocks, np.uint64), np.full(blocks, 1 << 48, np.uint64)
    width = 2 * BLOCK + 3
    digits, used = np.zeros(blocks * width, np.uint32), np.arange(0, blocks * width, width)

    def narrow(lanes: np.ndarray, new_low: np.ndarray, new_size: np.ndarray) -> None:
        short = np.flatnonzero(new_size < _LOW)
        if len(short):
            at = lanes[short]
            digits[used[at]] = new_low[short] >> _32  # bit 16 is a carry into the digit before
            used[at] += 1
            new_low[short] = (new_low[short] & _MASK) << _16
            new_size[short] <<= _16
        low[lanes], size[lanes] = new_low, new_size

    for step in range(int(lengths[0])):
        n = blocks if step < lengths[-1] else blocks - 1  # only the last block may be shorter
        actual = columns[step, :n]
        guess, chance = contexts.predict(n)
        hit = guess == actual
        part = size[:n] >> _16
        share = chance.astype(np.uint64) * part
        narrow(every[:n], low[:n] + np.where(hit, 0, share), np.where(hit, share, (part << _16) - share))
        missed = np.flatnonzero(~hit)
        if len(missed):
            part, ranks = size[missed] >> _16, actual[missed]
            narrow(missed, low[missed] + starts[ranks] * part, frequencies[ranks] * part)
        contexts.update(n, actual, hit)
    for shift in (32, 16, 0):
        value = low >> np.uint64(shift)
        digits[used] = value if shift == 32 else value & np.uint64(65535)
        used += 1
    while len(carries := np.flatnonzero(digits > 65535)):
        digits[carries] &= 65535
        digits[carries - 1] += 1
    digits = digits.astype("<u2")
    coded = [digits[i * width:used[i]].tobytes() for i in range(blocks)]
    return {"total": len(ids), "symbols": symbols.astype("<u4").tobytes(), "frequencies": frequencies.astype("<u4").tobytes(),
            "blocks": coded, "checksums": [zlib.crc32(x) for x in coded]}


def decode(coded: dict[str, object]) -> np.ndarray:
    """The ids of a coded stream; raises ValueError if a block's checksum is wrong."""
    if [zlib.crc32(x) for x in coded["blocks"]] != list(coded["checksums"]):
        raise ValueError("a block is damaged")
    if not coded["total"]:
        return np.zeros(0, np.uint32)
    symbols = np.frombuffer(coded["symbols"], "<u4")
    frequencies = np.frombuffer(coded["frequencies"], "<u4").astype(np.uint64)
    starts = np.cumsum(frequencies) - frequencies
    rank_at = np.repeat(np.arange(len(symbols), dtype=np.uint16), frequencies.astype(np.int64))
    lengths = _lengths(coded["total"])
    blocks = len(lengths)
    digits = np.frombuffer(b"".join(coded["blocks"]), "<u2")
    used = np.cumsum([0, *map(len, coded["blocks"])])[:-1] // 2

    contexts, every = _Contexts(blocks), np.arange(blocks)
    first, second, third = (digits[used + i].astype(np.uint64) for i in range(3))
    value, used = (first << _32) | (second << _16) | third, used + 3
    size = np.full(blocks, 1 << 48, np.uint64)
    columns = np.zeros((BLOCK, blocks), np.uint16)

    def narrow(lanes: np.ndarray, new_value: np.ndarray, new_size: np.ndarray) -> None:
        short = np.flatnonzero(new_size < _LOW)
        if len(short):
            at = lanes[short]
            new_value[short] = (new_value[short] << _16) | digits[used[at]]
            used[at] += 1
            new_size[short] <<= _16
        value[lanes], size[lanes] = new_value, new_size

    for step in range(int(lengths[0])):
        n = blocks if step < lengths[-1] else blocks - 1
        guess, chance = contexts.predict(n)
        part = size[:n] >> _16
        share = chance.astype(np.uint64) * part
        hit = value[:n] < share
        narrow(every[:n], value[:n] - np.where(hit, 0, share), np.where(hit, share, (part << _16) - share))
        ranks = guess
        missed = np.flatnonzero(~hit)
        if len(missed):
            part = size[missed] >> _16
            found = rank_at[np.minimum(value[missed] // part, np.uint64(_TOTAL - 1)).astype(np.int64)]
            narrow(missed, value[missed] - starts[found] * part, frequencies[found] * part)
            ranks[missed] = found
        contexts.update(n, ranks, hit)
        columns[step, :n] = ranks
    return symbols[columns.T.ravel()[:coded["total"]]]
