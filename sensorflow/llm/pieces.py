"""Fast encoding of whole texts by a ``tokenizers`` vocabulary: every distinct piece is encoded once.

Words repeat far more often than they are new, so a text is cut where its encoding is certain to
start afresh, and each piece is looked up among those encoded before.  The ids are exactly those the
library gives for the whole text.
"""

from __future__ import annotations

import re
import struct
from functools import lru_cache

import numpy as np

ID = np.dtype("<u4")
CACHED_PIECES = 1 << 19
CACHED_LENGTH = 64
# A space before white space, or at the end, belongs to a run that the byte-level pattern reads as a whole.
_SPACE_RUN = re.compile(r" (?:\s|\Z)")
_WORD_START = re.compile(r" (?=\S)")
# Latin words, with the signs after them, on one line or two: every pattern takes words, signs and line ends apart.
_PLAIN_WORD = r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)"
_PLAIN_PIECE = re.compile(rf"{_PLAIN_WORD}(?:\n{_PLAIN_WORD})?")


def byte_letters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary: itself if printable, else one from 256 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


def id_bytes(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class _Bounded(dict):
    """Ids, as bytes, by text.  At most ``CACHED_PIECES`` short texts are held; then it starts over."""

    def keep(self, text: str, ids: bytes) -> bytes:
        if len(text) <= CACHED_LENGTH:
            if len(self) >= CACHED_PIECES:
                self.clear()
            self[text] = ids
        return ids


class _Words(_Bounded):
    """Ids of single words and runs of signs, in the letters of a byte-level vocabulary."""

    def __init__(self, tokenizer):
        self.model = tokenizer.model
        self.letters = {byte: letter for letter, byte in byte_letters().items()}

    def __missing__(self, word: str) -> bytes:
        tokens = self.model.tokenize(word.encode().decode("latin-1").translate(self.letters))
        return self.keep(word, id_bytes([t.id for t in tokens]))


class _Pieces(_Bounded):
    """Ids of pieces between cuts, each with ``prefix`` before it."""

    def __init__(self, tokenizer, words: _Words, prefix: str, fold: bool):
        self.tokenizer, self.words, self.prefix, self.fold = tokenizer, words, prefix, fold

    def __missing__(self, piece: str) -> bytes:
        plain = _PLAIN_PIECE.fullmatch(piece)
        if not plain:
            return self.keep(piece, id_bytes(self.tokenizer.encode(self.prefix + piece, add_special_tokens=False).ids))
        word, signs, next_word, next_signs = plain.groups()
        ids = self._word(self.prefix + word, signs)
        if next_word:  # hardly ever repeats
            return ids + (b"" if self.fold else self.words["\n"]) + self._word(next_word, next_signs)
        return self.keep(piece, ids)

    def _word(self, word: str, signs: str) -> bytes:
        ids = self.words[word.lower() if self.fold else word]
        return ids + self.words[signs] if signs else ids


class PieceEncoder:
    """Encodes texts with the vocabulary file at ``path``, without added special tokens.

    ``spaces_count`` says that the vocabulary encodes white space and upper case.  Cuts are then made only before a
    single space that starts a word, and the space stays with its word.  Otherwise every space is a cut, and
    letters are lower-cased.
    """

    def __init__(self, path: str, spaces_count: bool):
        self.tokenizer = plain_tokenizer(path)
        self.spaces_count = spaces_count
        words = _Words(self.tokenizer)
        self.later = _Pieces(self.tokenizer, words, " " if spaces_count else "", not spaces_count)
        self.first = _Pieces(self.tokenizer, words, "", not spaces_count) if spaces_count else self.later

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        runs = self.spaces_count and _SPACE_RUN.search(text)
        first, *later = _WORD_START.split(text) if runs else text.split(" ")
        return self.first[first] + b"".join(map(self.later.__getitem__, later))


def plain_tokenizer(path: str):
    """The vocabulary file's tokenizer without truncation and padding."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=4)
def piece_encoder(path: str, spaces_count: bool) -> PieceEncoder:
    """One encoder per Python worker, so that later tasks find the pieces of earlier ones."""
    return PieceEncoder(path, spaces_count)
