"""Piece encoding against the library, also for odd and very long texts made up for the test."""

import random

import numpy as np
import pytest

from backoffice.llm import pieces
from backoffice.llm.word_ids import tokenizer_path

MODEL = "piece_bpe_32k.model"


@pytest.fixture(scope="module")
def library():
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=tokenizer_path(MODEL))


def test_ids_equal_the_library(library, monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED_BYTES", 20_000)  # forgets many times
    rng = random.Random(5)
    alphabet = "aaabcdeeehiilmnoorssttu  ▁\n\tÄéßñ漢字😀\u0000-.,'0189" + "".join(map(chr, range(0x250, 0x270)))
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randrange(60))) for _ in range(3000)]
    texts += ["the " * 20_000, "ab" * 100_000, "".join(rng.choice(alphabet.replace(" ", "")) for _ in range(200_000)), "漢" * 1000, "   ", " x ", ""]
    fst = pieces.PieceTransducer(tokenizer_path(MODEL))
    for text in texts:
        assert fst.encode(text) == np.array(library.encode(text), "<u4").tobytes()
        assert fst.used <= 20_000


def test_slices_bound_the_bytes(monkeypatch):
    monkeypatch.setattr(pieces, "SLICE_BYTES", 10)
    assert list(pieces._slices([3, 3, 3, 50, 0, 1])) == [(0, 2), (2, 3), (3, 4), (4, 6)]
    assert list(pieces._slices([])) == []
