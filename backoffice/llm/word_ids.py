"""Token ids of texts, joined from the remembered ids of their words.

For tokenizers that drop white space, a text's ids are the ids of its words in
order, so each worker encodes a word once and remembers it.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_WORDS = 1_000_000
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to TOKENIZER_DIR and must be readable on every executor."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_letters() -> list[str]:
    """The printable character that byte-level vocabularies use for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


class WordIds:
    """Encodes texts with a tokenizer whose ids don't depend on the white space between words."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.letters = byte_letters()
        self.ends = {end: self._whole([end])[0] for end in ".,"} | {"": b""}
        self.known: dict[bytes, bytes] = {b"": b""}

    def _whole(self, words: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch(words, add_special_tokens=False)]

    def _learn(self, words: set[bytes]) -> None:
        if len(self.known) + len(words) > MAX_WORDS:
            self.known = {b"": b""}
        others, tokenize, letters = [], self.tokenizer.model.tokenize, self.letters
        for word in words - self.known.keys():
            plain = _PLAIN.fullmatch(text := word.decode())
            if plain:  # one run of letters: the model alone gives the same ids, sooner
                run, end = plain.groups()
                run = run.lower()
                ids = [p.id for p in tokenize(run if run.isascii() else "".join([letters[b] for b in run.encode()]))]
                self.known[word] = pack(f"<{len(ids)}I", *ids) + self.ends[end]
            else:
                others.append((word, text))
        if others:
            self.known |= zip([w for w, _ in others], self._whole([t for _, t in others]))

    def encode(self, texts: pa.Array, rows: int = 2000) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For some rows at a time: all their ids, and where each text's ids end; missing text counts as empty."""
        for start in range(0, len(texts), rows):
            lists = pc.ascii_split_whitespace(texts.slice(start, rows).fill_null(""))
            words = lists.flatten().dictionary_encode()
            distinct = words.dictionary.cast(pa.binary()).to_pylist()
            self._learn(set(distinct))
            ids = [self.known[word] for word in distinct]
            lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            flat = np.frombuffer(b"".join(ids), "<u4")
            order = words.indices.to_numpy(zero_copy_only=False)
            per_word = lengths[order]
            ends = np.concatenate([[0], np.cumsum(per_word)])
            source = np.repeat((np.cumsum(lengths) - lengths)[order] - ends[:-1], per_word) + np.arange(ends[-1])
            offsets = lists.offsets.to_numpy()
            yield flat[source], ends[offsets[1:] - offsets[0]]


@cache
def word_ids(path: str) -> WordIds:
    """The worker's encoder for this file, which keeps its memory from task to task."""
    return WordIds(path)
