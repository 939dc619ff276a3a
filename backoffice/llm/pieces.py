"""SentencePiece encoding and decoding by a weighted finite-state transducer.

The transducer is compiled from the model file, once per worker.  Its parts are the
normaliser (a space before the text, visible marks for spaces, as the file says), an
automaton that finds all pieces in one pass over the text, and byte fallback, which
spells a character outside the vocabulary as bytes.  A path is a segmentation, and
encoding is the shortest path in the tropical semiring.

Merge-based (BPE) models define the segmentation by the order of merges, not by
summed scores.  The weights express that order: an arc costs nothing if its piece may
follow the one before, that is if no merge across their border would have come first,
and infinitely much otherwise.  A segmentation is the model's own if and only if it
costs nothing, so exactly one piece can end each prefix, and the shortest path keeps
one state per position.

Pieces never cross the place where a space follows another character, so paths are
found word by word; those of short words are remembered up to a number of bytes.
Missing text counts as empty and has no pieces.  Every input row gives a row; only
``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from backoffice.llm.word_ids import tokenizer_path

SPACE = "▁"
REMEMBERED_BYTES = 64_000_000
LONGEST_REMEMBERED = 64
SLICE_BYTES = 4_000_000
_OVERHEAD = 250  # of a remembered word, besides its text and ids
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_NONE, _START = -1, -2  # no path ends here; any piece may follow


class PieceTransducer:
    """Encodes and decodes with the pieces of a BPE model that has byte fallback."""

    def __init__(self, path: str):
        import ahocorasick
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece.SentencePieceProcessor(model_file=path)  # reads the vocabulary; the search is below
        spec = sentencepiece_model_pb2.ModelProto.FromString(model.serialized_model_proto())
        self.normalizer = spec.normalizer_spec
        if self.normalizer.precompiled_charsmap or not self.normalizer.escape_whitespaces or spec.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("the model's normaliser rewrites characters, which is not supported")
        size = model.get_piece_size()
        ordinary = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.ids = {model.id_to_piece(i): i for i in ordinary}
        self.pieces = {i: piece for piece, i in self.ids.items()}
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in range(size) if model.is_byte(i)}
        self.texts = [b""] * size
        for i, piece in self.pieces.items():
            self.texts[i] = piece.replace(SPACE, " ").encode()
        for b, i in self.bytes.items():
            self.texts[i] = bytes([b])
        # When a piece is merged: characters are there from the start, then the best score first.
        merges = sorted((i for i in ordinary if len(self.pieces[i]) > 1), key=lambda i: -model.get_score(i))
        self.turn = dict.fromkeys(ordinary, -1) | {i: turn for turn, i in enumerate(merges)}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.automaton.add_word(piece, (len(piece), i))
        self.automaton.make_automaton()
        self.halves: dict[int, tuple[int, int] | None] = {}
        self.words: dict[str, bytes] = {}
        self.used = 0
        self.neighbours: dict[int, bool] = {}

    def last_merge(self, piece: int) -> tuple[int, int] | None:
        """The two pieces that were merged into this one; None if merges never lead to it."""
        if piece not in self.halves:
            parts = [self.ids.get(c, _NONE) for c in self.pieces[piece]]
            while len(parts) > 2:
                options = [(self.turn[c], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if (c := self._merged(a, b)) != _NONE]
                if not options:
                    break
                at = min(options)[1]
                parts[at:at + 2] = [self._merged(parts[at], parts[at + 1])]
            self.halves[piece] = tuple(parts) if len(parts) == 2 and _NONE not in parts else None
        return self.halves[piece]

    def _merged(self, a: int, b: int) -> int:
        return self.ids.get(self.pieces[a] + self.pieces[b], _NONE) if a >= 0 and b >= 0 else _NONE

    def may_follow(self, piece: int, following: int) -> bool:
        """Whether merging the joint text of two pieces gives just these two.

        The merges next to the border are undone, latest first; the pieces hold if
        none across the border was possible before the merge that came next.
        """
        turn, before = self.turn, len(self.turn)
        if (turn[piece] >= 0 and self.last_merge(piece) is None) or (turn[following] >= 0 and self.last_merge(following) is None):
            return False
        while True:
            across = self._merged(piece, following)
            if across != _NONE and turn[across] < before:
                return False
            if turn[piece] < 0 and turn[following] < 0:
                return True
            if turn[piece] > turn[following]:
                before, piece = turn[piece], self.last_merge(piece)[1]
            else:  # of equal merges the left one comes first
                before, following = turn[following] + 1, self.last_merge(following)[0]

    def shortest_path(self, word: str) -> bytes:
        """Ids of one word, as little-endian unsigned 32-bit integers."""
        last, lengths = [_START, *[_NONE] * len(word)], [0] * (len(word) + 1)
        known, at = self.neighbours, -1
        for end, (length, piece) in self.automaton.iter(word):
            if end > at:
                # No piece ends at a character outside the vocabulary.  It merges with nothing, so a new run starts after it.
                if end > at + 1:
                    last[at + 2:end + 1] = [_START] * (end - at - 1)
                at = end
            if last[end + 1] != _NONE:
                continue
            before = last[end + 1 - length]
            if before == _NONE:
                continue
            if before >= 0:
                pair = before << 32 | piece
                allowed = known.get(pair)
                if allowed is None:
                    if len(known) >= LONGEST_REMEMBERED * 5000:
                        known.clear()
                    allowed = known[pair] = self.may_follow(before, piece)
                if not allowed:
                    continue
            elif self.turn[piece] >= 0 and self.last_merge(piece) is None:
                continue
            last[end + 1], lengths[end + 1] = piece, length
        last[at + 2:] = [_START] * (len(word) - at - 1)
        ids, end = [], len(word)
        while end:
            if last[end] >= 0:
                ids.append(last[end])
                end -= lengths[end]
            else:
                ids += [self.bytes[b] for b in reversed(word[end - 1].encode())]
                end -= 1
        return np.array(ids[::-1], "<u4").tobytes()

    def normalize(self, text: str) -> str:
        if self.normalizer.remove_extra_whitespaces:
            text = re.sub(" +", " ", text.strip(" "))
        return (SPACE if self.normalizer.add_dummy_prefix and text else "") + text.replace(" ", SPACE)

    def encode(self, text: str) -> bytes:
        out, words = [], self.words
        for word in _WORD.findall(self.normalize(text)):
            ids = words.get(word)
            if ids is None:
                ids = self.shortest_path(word)
                if len(word) <= LONGEST_REMEMBERED:
                    self.used += _OVERHEAD + 4 * len(word) + len(ids)
                    if self.used > REMEMBERED_BYTES:
                        words.clear()
                        self.used = 0
                    words[word] = ids
            out.append(ids)
        return b"".join(out)

    def decode(self, ids: np.ndarray) -> str:
        """The text of some ids, without the space that encoding puts before it."""
        text = b"".join(map(self.texts.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if self.normalizer.add_dummy_prefix else text


@cache
def transducer(path: str) -> PieceTransducer:
    return PieceTransducer(path)


def _slices(sizes: list[int]) -> Iterator[tuple[int, int]]:
    """Spans of rows that hold about ``SLICE_BYTES``, or a single larger row."""
    start = held = 0
    for i, size in enumerate(sizes):
        if held and held + size > SLICE_BYTES:
            yield start, i
            start, held = i, 0
        held += size + 1
    if start < len(sizes):
        yield start, len(sizes)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``ids``, the piece ids of every text."""

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = transducer(model).encode
        for batch in batches:
            texts = batch.column("text")
            for start, end in _slices([len(t.as_buffer() or b"") if t.is_valid else 0 for t in texts]):
                ids = [encode(text.as_py() or "") for text in texts[start:end]]
                offsets = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[start:end], lists], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, "doc_id long, ids array<int>")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """``doc_id, n_pieces, ids_crc32, text`` from ``doc_id`` and ``ids``; null ids give empty text."""

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = transducer(model).decode
        for batch in batches:
            lists = batch.column("ids")
            for start, end in _slices([4 * len(x.values) if x.is_valid else 0 for x in lists]):
                ids = [x.values.to_numpy(zero_copy_only=False).astype("<u4") if x.is_valid else np.zeros(0, "<u4") for x in lists[start:end]]
                columns = [pa.array([len(x) for x in ids], pa.int64()), pa.array([zlib.crc32(x.tobytes()) for x in ids], pa.int64()),
                           pa.array([decode(x) for x in ids], pa.string())]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[start:end], *columns], ["doc_id", "n_pieces", "ids_crc32", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, n_pieces long, ids_crc32 long, text string")


def run_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode and decode the whole ``documents`` table; the hash of the decoded text stands for it."""
    model = tokenizer_path("piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(spark.read.parquet(f"{source_dir}/documents.parquet"), model), model)
    return decoded.select("doc_id", "n_pieces", "ids_crc32", F.sha2("text", 256).alias("text_sha256"))
