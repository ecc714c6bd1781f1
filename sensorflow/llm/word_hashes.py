"""Words of texts as 64-bit hashes, and tables of such hashes in files that workers map into memory.

``Words`` finds the words of many texts at once in numpy, without a Python object for each word.  A word's hash is a
polynomial over its bytes, so all hashes of a text come from one running sum.

A hash table is a folder of files, one for each range of keys, in the shared folder.  A file holds its keys in ascending order, then
the values in the same order.  Tasks that run again write the same bytes, and a file takes its name only when it is complete.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyarrow import fs

from sensorflow.session import arrow_filesystem

KEY = np.dtype("<u8")
#: Texts are taken together up to this many bytes, and hashed in blocks of that length; a single text may be longer.
SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_LETTERS = np.random.default_rng(1).integers(1, 1 << 63, 256, dtype=KEY)


@lru_cache(maxsize=2)
def _powers(base: int) -> np.ndarray:
    """``base`` to the power of every place in a block, modulo 2^64."""
    return np.concatenate([np.ones(1, KEY), np.cumprod(np.full(SLICE_BYTES - 1, base, KEY))])


def mixed(keys: np.ndarray) -> np.ndarray:
    """``keys`` with all bits spread evenly; different keys stay different."""
    keys = (keys ^ keys >> KEY.type(32)) * KEY.type(0xD6E8FEB86659FD93)
    return keys ^ keys >> KEY.type(32)


def joined(keys: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Keys of phrases, from the keys of what comes before and the hashes of their last words."""
    return mixed(keys * KEY.type(_BASE) + words)


def byte_set(characters: str) -> np.ndarray:
    """A flag for each byte: whether it is one of these ASCII characters."""
    return np.isin(np.arange(256), list(characters.encode()))


class Words:
    """The words of ``texts``, A-Z lower-cased: their hashes, places in ``data`` and texts.  ``gaps`` flags the bytes between words."""

    def __init__(self, texts: list[bytes], gaps: np.ndarray):
        self.data = b"\n".join(texts).lower()
        codes = np.frombuffer(self.data, np.uint8)
        inside = np.zeros(len(codes) + 2, bool)
        np.logical_not(gaps[codes], out=inside[1:-1])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        self.starts, self.ends = edges[::2], edges[1::2]
        self.hashes = _hashes(codes, self.starts, self.ends)
        text_ends = np.cumsum([len(text) + 1 for text in texts])
        self.text = np.searchsorted(text_ends, self.starts, "right")


def _hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hashes, at = np.empty(len(starts), KEY), 0
    places, back = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))
    while at < len(starts):
        base = starts[at]
        to = int(np.searchsorted(ends, base + SLICE_BYTES, "right"))
        if to <= at:  # one word that fills more than a block
            hashes[at] = xxhash.xxh64_intdigest(codes[base : ends[at]].tobytes())
            at += 1
            continue
        block = codes[base : ends[to - 1]]
        sums = np.concatenate([np.zeros(1, KEY), np.cumsum(_LETTERS[block] * places[: len(block)])])
        hashes[at:to] = (sums[ends[at:to] - base] - sums[starts[at:to] - base]) * back[starts[at:to] - base]
        at = to
    return mixed(hashes)


def text_slices(batches: Iterator[pa.RecordBatch], *others: str) -> Iterator[tuple[list, ...]]:
    """Whole texts as bytes (NULL: empty) with their values of other columns, about ``SLICE_BYTES`` at a time."""
    for batch in batches:
        places = np.cumsum([0, *pc.fill_null(pc.binary_length(batch["text"]), 0).to_pylist()])
        first = 0
        while first < batch.num_rows:
            to = max(first + 1, int(np.searchsorted(places, places[first] + SLICE_BYTES, "right")) - 1)
            part = batch.slice(first, to - first)
            yield [text.as_py() or b"" for text in part["text"].cast(pa.binary())], *(part[name].to_pylist() for name in others)
            first = to


def key_range(keys: np.ndarray, bits: int) -> np.ndarray:
    """The range, of 2 to the power of ``bits``, that each key lies in."""
    return (keys >> KEY.type(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)


def write_range(root: str, number: int, keys: np.ndarray, values: np.ndarray) -> None:
    """Stores one range of a table: ascending ``keys`` and their ``values``."""
    system, folder = arrow_filesystem(root)
    system.create_dir(folder, recursive=True)
    path, draft = f"{folder}/{number}", f"{folder}/.{number}-{uuid.uuid4().hex}"
    with system.open_output_stream(draft) as out:
        out.write(keys.tobytes())
        out.write(values.tobytes())
    system.move(draft, path)


@lru_cache(maxsize=1 << 12)
def _mapped(path: str) -> pa.Buffer:
    return pa.memory_map(path).read_buffer()


def read_range(root: str, number: int, value: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values of one range; both are empty if it has none.  Files outside a mounted folder are read, not mapped."""
    system, folder = arrow_filesystem(root)
    path = f"{folder}/{number}"
    if system.get_file_info(path).type == fs.FileType.NotFound:
        return np.empty(0, KEY), np.empty(0, value)
    if isinstance(system, fs.LocalFileSystem):
        data = _mapped(path)
    else:
        with system.open_input_file(path) as file:
            data = file.read_buffer()
    count = data.size // (KEY.itemsize + value.itemsize)
    return np.frombuffer(data, KEY, count), np.frombuffer(data, value, count, count * KEY.itemsize)


def look_up(root: str, bits: int, value: np.dtype, keys: np.ndarray) -> np.ndarray:
    """The stored value of each key; zero where there is none."""
    wanted, back = np.unique(keys, return_inverse=True)
    found = np.zeros(len(wanted), value)
    numbers = key_range(wanted, bits)
    cuts = np.flatnonzero(np.diff(numbers, prepend=-1, append=-1))
    for first, to in zip(cuts, cuts[1:]):
        stored, values = read_range(root, int(numbers[first]), value)
        if len(stored):
            at = np.minimum(np.searchsorted(stored, wanted[first:to]), len(stored) - 1)
            same = stored[at] == wanted[first:to]
            found[first:to][same] = values[at[same]]
    return found[back]
