"""Approximate nearest neighbours by cosine with an inverted multi-index.

Vectors are scaled to length one and cut into two halves.  Each half is quantised by a codebook of its own, so K
centroids a half make K x K cells.  For a query, pairs of centroids are visited in order of their summed distance: a heap
holds the next pair of each row.  It stops when the visited cells hold a set share of all vectors.  The vectors in
these cells are ranked by their exact cosine.

The codebooks and the share are fitted to a bounded sample: the share is the smallest at which sampled queries find
``TARGET_RECALL`` of their true neighbours.  The sample is thinner than the table, so its neighbours lie farther away
and the share errs on the safe side.  Every vector is indexed.

Queries and vectors meet by the first centroid, in blocks of bounded size on both sides, so a common vector or a large
query set never fills one task.  The number of centroids grows with the table.

Defined results: vectors that are NULL, zero, or hold NULL or non-finite numbers take no part.  If vectors differ in length,
the shorter ones count as if they went on with zeros.  Ties go to the smaller ``vec_id``.  Rows without ``vec_id`` take no part.  Rows that
repeat a ``vec_id`` are candidates of their own, but never neighbours of themselves.  Other columns are neither read nor
returned.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.session import checkpointed, ship_package

NEIGHBOURS = 5
CENTROIDS, MOST_CENTROIDS = 64, 512
SAMPLE_ROWS = 10_000
SAMPLE_QUERIES = 200
TARGET_RECALL = 0.98
SHARES = (0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 1.0)
BLOCK_VECTORS = 16_384
BLOCK_QUERIES = 32_768
SEED = 11


class Codebooks(NamedTuple):
    """The centroids of both halves."""

    first: np.ndarray
    second: np.ndarray

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distances of the halves of vectors of length one to the centroids."""
        cut = self.first.shape[1]
        return _squares(vectors[:, :cut], self.first), _squares(vectors[:, cut:], self.second)


def _squares(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points**2).sum(axis=1)[:, None] - 2 * points @ centroids.T + (centroids**2).sum(axis=1)


def _scaled(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(float)
    return vectors / np.sqrt((vectors**2).sum(axis=1))[:, None]


def _k_means(points: np.ndarray, centroids: int, rounds: int = 12) -> np.ndarray:
    rng = np.random.default_rng(SEED)
    centroids = points[rng.choice(len(points), min(centroids, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = _squares(points, centroids).argmin(axis=1)
        counts = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centroids)
    return centroids


def visited_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> dict[int, list[int]]:
    """Cells in order of summed distance until they hold ``wanted`` vectors: second centroids by first centroid."""
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, found, held = [(first[rows[0]] + second[columns[0]], 0, 0)], {}, 0
    while heap and held < wanted:
        _, r, c = heappop(heap)
        i, j = int(rows[r]), int(columns[c])
        found.setdefault(i, []).append(j)
        held += sizes[i, j]
        if c + 1 < len(columns):
            heappush(heap, (first[i] + second[columns[c + 1]], r, c + 1))
        if c == 0 and r + 1 < len(rows):
            heappush(heap, (first[rows[r + 1]] + second[j], r + 1, 0))
    return found


def _cell_sizes(first: np.ndarray, second: np.ndarray, books: Codebooks) -> np.ndarray:
    sizes = np.zeros((len(books.first), len(books.second)), np.int64)
    np.add.at(sizes, (first, second), 1)
    return sizes


def fit(sample: np.ndarray, centroids: int = CENTROIDS) -> tuple[Codebooks, float]:
    """Codebooks, and the share of vectors to visit, from sampled vectors."""
    sample = _scaled(sample)
    cut = sample.shape[1] // 2
    books = Codebooks(_k_means(sample[:, :cut], centroids), _k_means(sample[:, cut:], centroids))
    first, second = books.distances(sample)
    cell = first.argmin(axis=1), second.argmin(axis=1)
    sizes = _cell_sizes(*cell, books)
    queries = np.arange(min(SAMPLE_QUERIES, len(sample)))
    cosine = sample[queries] @ sample.T
    cosine[queries, queries] = -2
    nearest = np.argsort(-cosine, axis=1)[:, :NEIGHBOURS]
    for share in SHARES:
        hits = 0
        for q in queries:
            cells = visited_cells(first[q], second[q], sizes, share * len(sample))
            hits += sum(cell[1][n] in cells.get(int(cell[0][n]), ()) for n in nearest[q])
        if hits >= TARGET_RECALL * nearest.size:
            break
    return books, share


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array | pd.Series) -> np.ndarray:
    if isinstance(column, pd.Series):
        return np.stack(column.to_numpy()).astype(float)
    return column.flatten().to_numpy().reshape(len(column), -1).astype(float)


def _rank(key: tuple, queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
    """The nearest vectors of each query among one block, by exact cosine."""
    out: list[tuple[int, int, float]] = []
    if len(queries) and len(vectors):
        asked, there = _matrix(queries["vector"]), _matrix(vectors["vector"])
        norms, ids, cells = np.sqrt((there**2).sum(axis=1)), vectors["vec_id"].to_numpy(), vectors["second"].to_numpy()
        unit = there / norms[:, None]
        for query, own, visited in zip(asked, queries["query_id"], queries["cells"]):
            at = np.flatnonzero(np.isin(cells, visited) & (ids != own))
            norm = np.sqrt((query**2).sum())
            near = unit[at] @ (query / norm)
            if len(at) > NEIGHBOURS:  # keep all that could tie, as this product rounds differently by place
                at = at[near >= np.partition(near, -NEIGHBOURS)[-NEIGHBOURS] - 1e-9]
            exact = (there[at] * query).sum(axis=1) / (norms[at] * norm)
            out += [(own, ids[at[k]], exact[k]) for k in np.lexsort((ids[at], -exact))[:NEIGHBOURS]]
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])


def nearest_vectors(embeddings: DataFrame, query_step: int) -> DataFrame:
    """The nearest neighbours of every vector whose ``vec_id`` is divisible by ``query_step``, among all others."""
    spark = embeddings.sparkSession
    ship_package(spark)
    vectors = embeddings.select("vec_id", F.col("embedding").alias("vector")).where(F.col("vec_id").isNotNull() & _usable(F.col("vector")))
    rows, shortest, longest = vectors.agg(F.count(F.lit(1)), F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if not rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if shortest < longest:
        zeros = F.array_repeat(F.lit(0).cast(vectors.schema["vector"].dataType.elementType), longest - F.size("vector"))
        vectors = vectors.withColumn("vector", F.concat("vector", zeros))
    sample = vectors.sample(min(1.0, SAMPLE_ROWS / rows), seed=SEED).select("vector").toPandas()["vector"]
    if not len(sample):
        sample = vectors.limit(1).toPandas()["vector"]
    books, share = fit(_matrix(sample), min(max(CENTROIDS, 2 * int(rows**0.25)), MOST_CENTROIDS))
    shared = spark.sparkContext.broadcast(books)

    def quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                first, second = shared.value.distances(_scaled(_matrix(batch["vector"])))
                cells = [pa.array(x.argmin(axis=1).astype(np.int32)) for x in (first, second)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *cells], ["vec_id", "vector", "first", "second"])

    kind = vectors.schema["vector"].dataType.simpleString()
    index = checkpointed(vectors.mapInArrow(quantise, f"vec_id long, vector {kind}, first int, second int"))
    held = index.groupBy("first", "second").count().toPandas()  # at most MOST_CENTROIDS squared rows
    sizes = np.zeros((len(books.first), len(books.second)), np.int64)
    sizes[held["first"], held["second"]] = held["count"]
    wanted = max(share * rows, NEIGHBOURS + 1)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            at, first, cells = [], [], []
            for k, distances in enumerate(zip(*shared.value.distances(_scaled(_matrix(batch["vector"]))))):
                found = visited_cells(*distances, sizes, wanted)
                at += [k] * len(found)
                first += found.keys()
                cells += found.values()
            taken = batch.take(pa.array(at, pa.int64()))
            columns = [*taken.columns, pa.array(first, pa.int32()), pa.array(cells, pa.list_(pa.int32()))]
            yield pa.RecordBatch.from_arrays(columns, ["query_id", "vector", "first", "cells"])

    queries = index.where(F.col("vec_id") % query_step == 0).select(F.col("vec_id").alias("query_id"), "vector")
    query_blocks = queries.count() // BLOCK_QUERIES + 1
    blocks = F.get(F.lit((sizes.sum(axis=1) // BLOCK_VECTORS + 1).tolist()), F.col("first"))
    asked = queries.mapInArrow(visit, f"query_id long, vector {kind}, first int, cells array<int>")
    asked = asked.select("*", F.pmod(F.xxhash64("query_id"), F.lit(query_blocks)).cast("int").alias("q"), F.explode(F.sequence(F.lit(0), blocks.cast("int") - 1)).alias("v"))
    there = index.select("*", F.pmod(F.xxhash64("vec_id"), blocks).cast("int").alias("v"), F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("q"))
    near = asked.groupBy("first", "q", "v").cogroup(there.groupBy("first", "q", "v")).applyInPandas(_rank, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= NEIGHBOURS).select("query_id", "rank", "vec_id", "score")
