"""Byte-level BPE encoding and decoding with forced boundaries.

BPE joins neighbouring bytes into ever longer tokens.  Two neighbouring bytes that stand side by side in no token of
the vocabulary can never be joined, so the text can be cut between them for certain.  The fragments are encoded
independently and their ids concatenated.  Fragments are short and repeat a lot, so each distinct one is
encoded once in a worker.

The vocabulary's pattern splits a text into words, numbers, signs and white space before any joining.  A cut must
not change that split, so cuts are made only between ASCII characters, never after white space (whose runs are read as a
whole) and not before an apostrophe that follows a sign (it could turn into a contraction).

Defined results: a NULL text counts as empty, with no ids.  Bytes that are not
UTF-8 decode to the replacement character.  Other columns are neither read nor returned.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sensorflow.llm.pieces import CACHED_LENGTH, CACHED_PIECES, ID, byte_letters, id_bytes, plain_tokenizer
from sensorflow.session import ship_package


class ForcedBoundaryCodec:
    """Encodes and decodes texts with the byte-level BPE vocabulary at ``path``."""

    def __init__(self, path: str):
        self.tokenizer = plain_tokenizer(path)
        letters, added = byte_letters(), self.tokenizer.get_added_tokens_decoder()
        self.model, self.letters = self.tokenizer.model, {byte: letter for letter, byte in letters.items()}
        self.token_bytes = [b""] * self.tokenizer.get_vocab_size()
        for token, k in self.tokenizer.get_vocab().items():
            self.token_bytes[k] = token.encode() if k in added else bytes(letters[c] for c in token)
        self.cuts = self._forced_cuts()
        self.known: dict[bytes, bytes] = {}

    def _forced_cuts(self) -> np.ndarray:
        """``cuts[a, b]``: a text is cut between the bytes a and b."""
        cuts = np.ones((256, 256), bool)
        for token in self.token_bytes:
            at = np.frombuffer(token, np.uint8)
            cuts[at[:-1], at[1:]] = False
        codes = np.arange(256)
        ascii_ = codes < 128
        space = np.isin(codes, [*range(9, 14), *range(28, 33)])
        sign = ascii_ & ~space & ~np.array([chr(c).isalnum() for c in codes])
        cuts &= (ascii_ & ~space)[:, None] & ascii_[None, :]
        cuts[sign, ord("'")] = False
        return cuts

    def fragments(self, text: str) -> list[bytes]:
        data = text.encode()
        codes = np.frombuffer(data, np.uint8)
        at = (np.flatnonzero(self.cuts[codes[:-1], codes[1:]]) + 1).tolist()
        return [data[a:b] for a, b in zip([0, *at], [*at, len(data)])]

    def _joined(self, fragment: bytes) -> bytes:
        letters = fragment[1:] if fragment[:1] == b" " else fragment
        if letters.isalpha():  # one word, which no pattern splits
            return id_bytes([t.id for t in self.model.tokenize(fragment.decode().translate(self.letters))])
        return id_bytes(self.tokenizer.encode(fragment.decode(), add_special_tokens=False).ids)

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit integers."""
        fragments = self.fragments(text)
        new = {f for f in fragments if f not in self.known}
        if new:
            if len(self.known) > CACHED_PIECES:
                self.known = {f: self.known[f] for f in fragments if f in self.known}
            for f in new:
                self.known[f] = self._joined(f)
        ids = b"".join(map(self.known.__getitem__, fragments))
        for f in new:
            if len(f) > CACHED_LENGTH:
                del self.known[f]
        return ids

    def decode(self, ids: bytes) -> str:
        """The text of ids, special tokens included."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, ID).tolist())).decode(errors="replace")


@lru_cache(maxsize=2)
def codec(path: str) -> ForcedBoundaryCodec:
    """One codec per Python worker."""
    return ForcedBoundaryCodec(path)


def encode_and_decode(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document the number of ids, and checksums of the ids and of the text decoded from them."""
    ship_package(docs.sparkSession)

    def both_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(tokenizer_path)
        for batch in batches:
            counts, ids_sums, text_sums = [], [], []
            for text in batch["text"]:
                ids = own.encode(text.as_py() or "")
                counts.append(len(ids) // ID.itemsize)
                ids_sums.append(hashlib.sha256(ids).hexdigest())
                text_sums.append(hashlib.sha256(own.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids_sums, pa.string()), pa.array(text_sums, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(both_ways, schema)
