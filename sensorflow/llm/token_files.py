"""Token ids of a corpus in binary blocks, with document boundaries in Elias-Fano coding.

A block holds the ids of consecutive documents in one array, of 16-bit integers if the vocabulary allows, and
the places where documents end.  These places only grow, so Elias-Fano coding stores them in about
2 + log2(tokens per document) bits each: the low bits as they are, and the high bits as gaps in a bit vector.  The
place of the i-th set bit gives the i-th end, so any document is found without a table of 64-bit offsets.

Blocks are rows of a Parquet dataset, so they can lie in any store that Spark writes to, and a task that is run again
leaves no partial file.  Blocks are ordered by ``part``, then ``block``; documents ascend by ``doc_id`` through them.

Defined results: a NULL or empty text has only the end id.  Rows without ``doc_id`` come first, and rows that repeat
one are neighbours.  Other columns are neither read nor written.  An empty table gives an empty dataset.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm.pieces import ID, piece_encoder
from sensorflow.session import ship_package

END_ID = 0
BLOCK_TOKENS = 1 << 18
# One set bit in so many has its place stored, where a search for the bits after it begins.
SELECT_STEP = 256
_BLOCK = (
    "part long, block long, first_token long, tokens long, id_bytes int, ids binary, doc_ids array<long>,"
    " low_bits int, low binary, high binary, hints binary"
)
_NAMES = [x.split()[0] for x in _BLOCK.split(", ")]


class Boundaries:
    """Ascending numbers in Elias-Fano coding."""

    def __init__(self, count: int, low_bits: int, low: bytes, high: bytes, hints: bytes):
        self.count, self.low_bits, self.low, self.high, self.hints = count, low_bits, low, high, hints

    @classmethod
    def encode(cls, values: np.ndarray) -> Boundaries:
        count, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(1, count)).bit_length() - 1)
        bits = (values[:, None] >> np.arange(low_bits)) & 1
        places = (values >> low_bits) + np.arange(count)
        high = np.zeros((top >> low_bits) + count + 1, np.uint8)
        high[places] = 1
        return cls(
            count, low_bits, np.packbits(bits.astype(np.uint8)).tobytes(), np.packbits(high).tobytes(), places[::SELECT_STEP].astype("<u4").tobytes()
        )

    def _low(self, first: int, count: int) -> np.ndarray:
        start, stop = first * self.low_bits, (first + count) * self.low_bits
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8)[start // 8 : -(-stop // 8)])[start % 8 :][: stop - start]
        return bits.reshape(count, self.low_bits) @ (1 << np.arange(self.low_bits))

    def select(self, first: int, count: int = 1) -> np.ndarray:
        """The numbers from the ``first`` on, found between the nearest stored places around them."""
        hints, high = np.frombuffer(self.hints, "<u4"), np.frombuffer(self.high, np.uint8)
        step, later = first // SELECT_STEP, (first + count - 1) // SELECT_STEP + 1
        start, stop = int(hints[step]), int(hints[later]) if later < len(hints) else 8 * len(high)
        ones = np.flatnonzero(np.unpackbits(high[start // 8 : -(-stop // 8)])[start % 8 :]) + start
        places = ones[first - step * SELECT_STEP :][:count]
        return (places - np.arange(first, first + count) << self.low_bits) + self._low(first, count)


def _boundaries(row: dict) -> Boundaries:
    return Boundaries(len(row["doc_ids"]), row["low_bits"], row["low"], row["high"], row["hints"])


def _blocks(path: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = piece_encoder(path, True), TaskContext.get().partitionId()
        width = np.dtype("<u2" if encoder.tokenizer.get_vocab_size() <= 1 << 16 else ID)
        end = np.array([END_ID], width).tobytes()
        ids, doc_ids, ends, block, first = [], [], [0], 0, 0

        def full() -> pa.RecordBatch:
            coded = Boundaries.encode(np.array(ends[1:]))
            row = (part, block, first, ends[-1], width.itemsize, b"".join(ids), doc_ids, coded.low_bits, coded.low, coded.high, coded.hints)
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, _TYPES)], _NAMES)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids += [np.frombuffer(encoder.encode(text.as_py() or ""), ID).astype(width).tobytes(), end]
                doc_ids.append(doc_id)
                ends.append(ends[-1] + len(ids[-2]) // width.itemsize + 1)
                if ends[-1] >= BLOCK_TOKENS:
                    yield full()
                    first, block = first + ends[-1], block + 1
                    ids, doc_ids, ends = [], [], [0]
        if doc_ids:
            yield full()

    return write


_TYPES = [
    pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int64()), pa.int32(), pa.binary(), pa.binary(), pa.binary(),
]


def write_token_blocks(docs: DataFrame, tokenizer_path: str, path: str) -> None:
    """Encodes every text, with an end id, and writes the blocks to ``path`` in ascending order of ``doc_id``."""
    ship_package(docs.sparkSession)
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_blocks(tokenizer_path), _BLOCK).write.parquet(path)


def read_token_blocks(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: where its ids start in the corpus, how many they are, and their checksum as 32-bit integers."""
    ship_package(spark)
    blocks = spark.read.parquet(path)
    sizes = blocks.groupBy("part").agg(F.sum("tokens").alias("tokens")).orderBy("part").collect()
    starts = dict(zip((r["part"] for r in sizes), accumulate((r["tokens"] for r in sizes), initial=0)))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ends = _boundaries(row).select(0, len(row["doc_ids"]))
                ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}").astype(ID)
                begins = np.concatenate([[0], ends[:-1]])
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(begins, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(begins + row["first_token"] + starts[row["part"]]), pa.array(ends - begins), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return blocks.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_document(spark: SparkSession, path: str, doc_id: int) -> np.ndarray:
    """The ids of one document, cut out of the block that holds it."""
    row = spark.read.parquet(path).where(F.array_contains("doc_ids", doc_id)).first()
    if row is None:
        raise KeyError(doc_id)
    place, ends = row["doc_ids"].index(doc_id), _boundaries(row)
    start, stop = int(ends.select(place - 1)[0]) if place else 0, int(ends.select(place)[0])
    return np.frombuffer(row["ids"], f"<u{row['id_bytes']}")[start:stop]
