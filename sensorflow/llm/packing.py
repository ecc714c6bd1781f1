"""Packing documents into training sequences of fixed length: linear grouping, then best fit.

Only the number of pieces of each length matters for the plan, and there are no more lengths than tokens in a
sequence.  So the plan is made from that small histogram, whatever the size of the corpus:

1. Large pieces are sorted by length and cut into groups of equal size.  Each group is rounded up to its
   longest piece, which leaves few sizes.
2. A linear programme over *configurations* (which sizes go together into one sequence) finds the mix that needs
   the fewest sequences.  Its configurations are found one by one, by a knapsack over the current prices.
3. Actual pieces take the places of their group.  They are shorter than the size planned for, so room is left.
4. The other pieces, longest first, go where they fit best.

The plan says, for ranges of equally long pieces, where they go.  Spark numbers the pieces of each length and looks
each number up in the plan.

Defined results: a NULL or empty text is one piece that holds only the end id.  Rows without ``doc_id`` or with
a repeated one are packed like others.  Other columns are neither read nor returned.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.pieces import ID, piece_encoder
from sensorflow.session import checkpointed, ship_package

SEQUENCE_TOKENS = 2048
END_ID = 0
GROUPS = 48
# Pieces above this share of a sequence count as large.  Each share is tried, as which is best depends on the lengths.
LARGE_SHARES = (1 / 2, 1 / 4)
_MAX_COLUMNS = 400


def _best_configuration(sizes: np.ndarray, prices: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The configuration of highest total price that fits into ``room`` (a knapsack with repetition)."""
    value, taken = np.zeros(room + 1), np.full(room + 1, -1)
    for r in range(int(sizes.min()), room + 1):
        fits = sizes <= r
        total = np.where(fits, value[np.where(fits, r - sizes, 0)] + prices, 0)
        best = int(total.argmax())
        value[r], taken[r] = (total[best], best) if total[best] > value[r - 1] else (value[r - 1], -2)
    counts, r = np.zeros(len(sizes), np.int64), room
    while taken[r] != -1:
        if taken[r] == -2:
            r -= 1
        else:
            counts[taken[r]] += 1
            r -= sizes[taken[r]]
    return value[room], counts


def configurations(sizes: np.ndarray, demand: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """Configurations of ``sizes`` with the number of sequences to fill by each, from the linear programme rounded down."""
    if not len(sizes):
        return []
    columns = np.diag(room // sizes).astype(float)
    for _ in range(_MAX_COLUMNS):
        amounts = np.linalg.solve(columns, demand)
        value, new = _best_configuration(sizes, np.linalg.solve(columns.T, np.ones(len(sizes))), room)
        if value <= 1 + 1e-9:
            break
        entering = np.linalg.solve(columns, new)
        ratios = np.full(len(sizes), np.inf)
        np.divide(np.maximum(amounts, 0), entering, out=ratios, where=entering > 1e-9)
        columns[:, int(ratios.argmin())] = new
    amounts = np.floor(np.maximum(np.linalg.solve(columns, demand), 0) + 1e-6).astype(np.int64)
    return [(columns[:, k].astype(np.int64), int(n)) for k, n in enumerate(amounts) if n]


class Plan:
    """Where pieces go: runs of equally long pieces, numbered from 0 for each length, and the sequences they fill."""

    def __init__(self, pieces: dict[int, int], room: int, large_share: float):
        self.room, self.large_share, self.sequences = room, large_share, 0
        self.next_rank: Counter[int] = Counter()
        self.runs: list[tuple[int, int, int, int, int]] = []  # length, first rank, first sequence, pieces in a sequence, offset
        self.open: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by tokens left: first sequence, number of sequences
        self.lefts: list[int] = []
        rest = Counter({n: k for n, k in pieces.items() if k})
        self._place_large(rest)
        for length in sorted(rest, reverse=True):
            self._best_fit(length, rest[length])

    def _put(self, length: int, count: int, sequence: int, each: int, left: int) -> None:
        self.runs.append((length, self.next_rank[length], sequence, each, self.room - left))
        self.next_rank[length] += count

    def _leave(self, left: int, sequence: int, count: int) -> None:
        if left and count:
            if not self.open[left]:
                insort(self.lefts, left)
            self.open[left].append((sequence, count))

    def _place_large(self, rest: Counter[int]) -> None:
        """Linear grouping: plans by rounded sizes and fills the plan with actual pieces, which leave ``rest``."""
        large = sorted((n for n in rest if self.room * self.large_share < n < self.room), reverse=True)
        per_group = -(-sum(rest[n] for n in large) // GROUPS)
        groups: list[list[list[int]]] = []  # of runs: length, count
        free = 0
        for n in large:
            count = rest[n]
            while count:
                if not free:
                    groups.append([])
                    free = per_group
                take = min(free, count)
                groups[-1].append([n, take])
                free, count = free - take, count - take
        sizes = np.array([g[0][0] for g in groups], np.int64)
        demand = np.array([sum(k for _, k in g) for g in groups], float)
        kept, at = np.unique(sizes, return_inverse=True)  # groups may share their longest length
        merged = [[run for g in np.flatnonzero(at == k) for run in groups[g]] for k in range(len(kept))]
        for counts, amount in configurations(kept, np.bincount(at, demand) if len(at) else demand, self.room):
            filled = [(self.sequences, amount, self.room)]
            self.sequences += amount
            for k in np.repeat(np.arange(len(kept)), counts)[::-1]:
                filled = list(self._substitute(filled, merged[k], rest))
            for sequence, count, left in filled:
                self._leave(left, sequence, count)

    def _substitute(self, places: list[tuple[int, int, int]], group: list[list[int]], rest: Counter[int]) -> Iterator[tuple[int, int, int]]:
        """Puts the group's next piece into each place; yields the places split by what is left in them."""
        for sequence, count, left in places:
            while count and group:
                length, there = group[0]
                take = min(count, there)
                self._put(length, take, sequence, 1, left)
                yield sequence, take, left - length
                rest[length] -= take
                group[0][1] -= take
                if not group[0][1]:
                    group.pop(0)
                sequence, count = sequence + take, count - take
            if count:
                yield sequence, count, left

    def _best_fit(self, length: int, count: int) -> None:
        """Puts ``count`` pieces where the least room that suffices is left, else into new sequences."""
        while count:
            k = bisect_left(self.lefts, length)
            if k == len(self.lefts):
                each = self.room // length
                new = -(-count // each)
                self._leave(self.room, self.sequences, new)
                self.sequences += new
                continue
            left = self.lefts[k]
            sequence, there = self.open[left].pop()
            if not self.open[left]:
                self.lefts.pop(k)
            each = min(left // length, count)
            full = min(there, count // each)
            self._put(length, full * each, sequence, each, left)
            self._leave(left - each * length, sequence, full)
            self._leave(left, sequence + full, there - full)
            count -= full * each

    def lookup(self) -> tuple[np.ndarray, np.ndarray]:
        """Run starts as sortable keys (length, first rank), and the runs."""
        runs = np.array(sorted(self.runs), np.int64).reshape(-1, 5)
        return (runs[:, 0] << 48) + runs[:, 1], runs


def best_plan(pieces: dict[int, int], room: int = SEQUENCE_TOKENS) -> Plan:
    """The plan with the fewest sequences for a histogram of piece lengths."""
    return min((Plan(pieces, room, share) for share in LARGE_SHARES), key=lambda plan: plan.sequences)


def _cut(path: str, room: int):
    """Encodes texts and cuts them into pieces.  ``nth`` counts the pieces of a length within the task."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = piece_encoder(path, False), TaskContext.get().partitionId(), Counter()
        end = np.array([END_ID], ID).tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = encoder.encode(text.as_py() or "") + end
                for k, at in enumerate(range(0, len(ids), room * ID.itemsize)):
                    piece = ids[at : at + room * ID.itemsize]
                    length = len(piece) // ID.itemsize
                    rows.append((doc_id, k, k * room, length, zlib.crc32(piece), part, seen[length]))
                    seen[length] += 1
            yield pa.RecordBatch.from_pylist([dict(zip(_PIECES.names, r)) for r in rows], _PIECES)

    return pieces


_PIECES = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("part", pa.int64()), ("nth", pa.int64())]
)


def pack_documents(docs: DataFrame, tokenizer_path: str, room: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document: its ids' place in the document, and its sequence and place there."""
    spark = docs.sparkSession
    ship_package(spark)
    cut = docs.select("doc_id", "text").mapInArrow(
        _cut(tokenizer_path, room), "doc_id long, piece int, start long, length long, ids_crc32 long, part long, nth long"
    )
    pieces = checkpointed(cut)
    counts = checkpointed(pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")))
    histogram = counts.groupBy("length").agg(F.sum("n").alias("n")).collect()
    plan = spark.sparkContext.broadcast(best_plan({r["length"]: r["n"] for r in histogram}, room).lookup())

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        starts, runs = plan.value
        run = runs[np.searchsorted(starts, (length.to_numpy() << 48) + rank.to_numpy(), side="right") - 1]
        nth = rank.to_numpy() - run[:, 1]
        return pd.DataFrame({"sequence_id": run[:, 2] + nth // run[:, 3], "offset": run[:, 4] + nth % run[:, 3] * run[:, 0]})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    placed = pieces.join(firsts, ["length", "part"]).withColumn("at", place("length", F.col("first") + F.col("nth")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")
