"""Token ids of texts by a byte-level BPE vocabulary file of the ``tokenizers`` library.

The vocabulary's split pattern starts a new token at a single space or line end between two non-blank characters, so a
text can be cut there, and each different piece needs to be encoded only once per Python worker.
"""

from __future__ import annotations

import os
import re
import uuid
from array import array
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

END_ID = 0  # closes each document
VOCABULARY = "byte_bpe_50k.json"
REMEMBERED = 1_000_000  # pieces a worker keeps
# Blanks next to each other, or of another kind than a space or a line end between two words.
UNEVEN = re.compile(r"\s\s|\x00|[^\S \n]|^\s|\s\Z|<\|")
WORD_AND_MARK = re.compile(r"( ?[^\W\d_]+)([.,!?;:%#*&$|]+)")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


# The byte-level alphabet of the vocabulary file: printable bytes stand for themselves, the others follow from 256.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
ALPHABET = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}


def is_even(text: str) -> bool:
    """Whether a text can be cut at its spaces and line ends. Printable texts, nearly all, need no expression."""
    line = text.replace("\n", " ")
    if "  " in line or line[:1] == " " or line[-1:] == " " or "<|" in line:
        return False
    return line.isprintable() or not UNEVEN.search(text)


class Pieces(dict):
    """Ids of pieces of text as little-endian 32-bit numbers, made when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer
        self.merge = tokenizer.model.tokenize

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        if piece.isalpha() or piece[:1] == " " and piece[1:].isalpha():  # one token of the split pattern
            if piece.isascii():  # only its space is spelt otherwise
                spelt = piece.replace(" ", chr(ALPHABET[32]))
            else:
                spelt = piece.encode("utf-8").decode("latin-1").translate(ALPHABET)
            ids = array("I", [t.id for t in self.merge(spelt)]).tobytes()
        elif m := WORD_AND_MARK.fullmatch(piece):
            ids = self[m[1]] + self[m[2]]
        else:
            ids = encode_whole(self.tokenizer, [piece])[0]
        self[piece] = ids
        return ids


def encode_whole(tokenizer: Tokenizer, texts: list[str]) -> list[bytes]:
    return [array("I", e.ids).tobytes() for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


@lru_cache(maxsize=1)
def known_pieces(path: str, run: str) -> Pieces:
    """The pieces of a vocabulary file, kept by a Python worker between the tasks of one run, never for the next run."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Pieces(Tokenizer.from_file(path))


class Encoder:
    """Turns texts into ids; the vocabulary is read where it is first needed."""

    def __init__(self, path: str):
        self.path = path
        self.run = uuid.uuid4().hex

    @property
    def tokenizer(self) -> Tokenizer:
        return known_pieces(self.path, self.run).tokenizer

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, END_ID last."""
        end = array("I", [END_ID]).tobytes()
        even = [is_even(t) for t in texts]
        alone = iter(encode_whole(self.tokenizer, [t for t, e in zip(texts, even) if not e]))
        known = known_pieces(self.path, self.run).__getitem__
        return [np.frombuffer((b"".join(map(known, t.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0"))) if e else next(alone)) + end,
                              dtype="<u4") for t, e in zip(texts, even)]
