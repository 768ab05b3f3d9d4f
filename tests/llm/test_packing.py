"""Packed sequences hold every token once, and little else."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from loadex.llm import packing
from loadex.llm.pieces import tokenizer_file

SCHEMA = "doc_id long, text string, pieces string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts from nothing up to several sequences long."""
    rng = random.Random(3)
    return [None, "", " ", "same", "same"] + [" ".join(rng.choices(["one", "two", "three", "\n", "é"], k=int(2 ** rng.uniform(0, 13)))) for _ in range(300)]


@pytest.mark.parametrize("capacity", [2048, 300])
def test_every_token_lies_in_one_piece(spark, texts, capacity):
    docs = spark.createDataFrame([(i or None, text, "?") for i, text in enumerate(texts)], SCHEMA).repartition(3)
    tokenizer = Tokenizer.from_file(tokenizer_file())
    want = {i or None: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for i, text in enumerate(texts)}
    sequences = packing.pack(docs, tokenizer_file(), capacity=capacity).collect()
    got = {doc_id: [None] * len(ids) for doc_id, ids in want.items()}
    padding = 0
    for sequence in sequences:
        ids, at = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == at and piece.length > 0 and piece.doc_tokens == len(want[piece.doc_id])
            place = slice(piece.start, piece.start + piece.length)
            assert got[piece.doc_id][place] == [None] * piece.length
            got[piece.doc_id][place] = ids[at:at + piece.length]
            at += piece.length
        assert at == len(ids) <= capacity
        padding += 0 if at & (at - 1) == 0 else capacity - at
    assert got == want
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    assert padding <= 0.02 * sum(map(len, want.values()))


def test_lengths_are_cut_into_whole_places():
    assert packing.places(1024) == ((2, 1024),) and packing.places(680) == ((3, 680),)
    assert packing.places(1500) == ((2, 1024), (5, 409), (0, 67)) and packing.places(5) == ((0, 5),) and packing.places(0) == ()
    for length in range(2048):
        parts = packing.places(length)
        assert sum(size for _, size in parts) == length and len(parts) <= 5
        assert all(k == 0 or 2048 // k * (1 - packing.SLACK) <= size <= 2048 // k for k, size in parts)


def test_no_documents(spark):
    assert packing.pack(spark.createDataFrame([], SCHEMA), tokenizer_file()).count() == 0
