"""Fast exact encoding with a byte-level tokenizer: every distinct piece of text is encoded once per worker.

A byte-level tokenizer first splits a text into words and never merges across them. A space followed by
anything but white space always begins such a word, whatever stands before it. So the text may be cut
there, and the ids of the parts in a row are the ids of the whole.
"""

from __future__ import annotations

import functools
import json
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

# Pieces remembered by a worker before it starts afresh, about 150 MB.
KNOWN_PIECES = 600_000
# Text taken from a batch at a time.
GROUP_BYTES = 1 << 20
_CUT = re.compile(r" (?=\S)")
_RUN_OF_SPACE = re.compile(r" (?:\s|\Z)")
_WORD_AND_MARKS = r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)"
_PLAIN_WORD = re.compile(rf"{_WORD_AND_MARKS}(?:\n{_WORD_AND_MARKS})?")


def _byte_letters() -> list[str]:
    """The letters by which byte-level vocabularies write the 256 byte values: visible Latin-1 characters
    stand for themselves, all others for the code points from 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in visible]
    return [chr(b if b in visible else 256 + others.index(b)) for b in range(256)]


_LETTERS = str.maketrans({chr(b): letter for b, letter in enumerate(_byte_letters())})

# A part of a text: a string stands for itself after a space, a tuple holds a text's first part.
Part = str | tuple[str]


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, which defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str]]]:
    """First and second column (ids and texts) of some rows at a time, about ``GROUP_BYTES`` of text together."""
    for batch in batches:
        step = max(1, GROUP_BYTES * len(batch) // max(1, batch.column(1).nbytes))
        for first in range(0, len(batch), step):
            part = batch.slice(first, step)
            yield part.column(0).to_pylist(), [text or "" for text in part.column(1).to_pylist()]


class _KnownParts(dict):
    """The ids of parts met so far. A new part is encoded by looking it up, so texts need one pass."""

    def __init__(self, encode: Callable[[Part], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, part: Part) -> bytes:
        ids = self[part] = self.encode(part)
        return ids


class PieceEncoder:
    """Encodes texts with one tokenizer file; ids come back as little-endian 32-bit integers."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        splitter = spec.get("pre_tokenizer") or {}
        self.cuts = (splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
                     and not splitter.get("add_prefix_space") and not spec.get("normalizer"))
        self.model = self.tokenizer.model
        self.bits = max(1, (self.tokenizer.get_vocab_size() - 1).bit_length())
        self.id_bytes = [i.to_bytes(4, "little") for i in range(1 << self.bits)]
        self.known = _KnownParts(self._encode_part)
        self._marks = functools.lru_cache(maxsize=1000)(self._word)

    def cut(self, text: str) -> list[Part]:
        """The parts of a text that can be encoded apart."""
        if not self.cuts:
            return [(text,)]
        parts = _CUT.split(text) if _RUN_OF_SPACE.search(text) else text.split(" ")
        parts[0] = (parts[0],)
        return parts

    def learn(self, cut_texts: list[list[Part]]) -> dict[Part, bytes]:
        """The ids of every part of the given texts, each encoded when it is first looked up."""
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        return self.known

    def _encode_part(self, part: Part) -> bytes:
        if isinstance(part, tuple):
            return self._encode_text(part[0])
        if part.isascii() and part.isalpha():
            return self._merge(_LETTERS[ord(" ")] + part)
        # letters, the marks behind them and a line break are words of their own to the tokenizer
        word = _PLAIN_WORD.fullmatch(part)
        if not word:
            return self._encode_text(" " + part)
        first, marks, second, more = word.groups()
        if first == part:
            return self._word(" " + part)
        ids = self.known[first] + self._marks(marks)
        return ids + self._marks("\n") + self._word(second) + self._marks(more) if second else ids

    def _encode_text(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _word(self, word: str) -> bytes:
        """The ids of a single word (or of nothing), straight from the tokenizer's merges."""
        return self._merge(word.encode().decode("latin-1").translate(_LETTERS)) if word else b""

    def _merge(self, letters: str) -> bytes:
        return b"".join([self.id_bytes[token.id] for token in self.model.tokenize(letters)])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        cut_texts = [self.cut(text) for text in texts]
        ids = self.learn(cut_texts).__getitem__
        return [b"".join(map(ids, parts)) for parts in cut_texts]


@functools.lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer file, kept between tasks."""
    return PieceEncoder(path)
