"""Exact nearest neighbours by cosine, from int8 tiles with error bounds."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of one block of queries and of one block of candidates. A task holds one of each.
QUERY_ROWS, CANDIDATE_ROWS = 2_000, 20_000
# Candidates multiplied at a time.
TILE_ROWS = 2_000
# float32 sums of int8 products are exact up to 2**24, that is for so many components at a time.
EXACT_COMPONENTS = 1_000


def _usable(vector: Column) -> Column:
    """Whether all components are finite numbers, and one of them isn't zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return finite & F.exists(vector, lambda x: x != 0)


class _Quantised:
    """Unit vectors as int8 codes times a scale per row, with the length of what is lost."""

    def __init__(self, vectors: np.ndarray):
        unit = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit /= np.sqrt((unit * unit).sum(axis=1, keepdims=True))
        self.scale = np.abs(unit).max(axis=1) / 127
        self.codes = np.rint(unit / self.scale[:, None]).astype(np.int8)
        self.lost = np.sqrt(((unit - self.codes * self.scale[:, None]) ** 2).sum(axis=1)) + 1e-9


def _bounds(queries: _Quantised, tile: _Quantised) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of every cosine between the two blocks."""
    product = np.zeros((len(queries.codes), len(tile.codes)))
    for k in range(0, queries.codes.shape[1], EXACT_COMPONENTS):
        part = slice(k, k + EXACT_COMPONENTS)
        product += queries.codes[:, part].astype(np.float32) @ tile.codes[:, part].astype(np.float32).T
    product *= queries.scale[:, None] * tile.scale
    # q.c = (q' + e).(c' + f), where |q| = |c| = 1, |e| and |f| are known and |c'| <= 1 + |f|.
    error = tile.lost + queries.lost[:, None] * (1 + tile.lost)
    return product - error, product + error


def _cosine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows in double precision; the same for equal pairs wherever they stand."""
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
                     k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ``k`` nearest rows of ``vectors`` to each query, tile by tile: (query, row id, score).

    Of equal vectors only the ``k`` + 1 with the smallest ids can be among the nearest, so only
    those take part. Each tile's int8 products bound the cosines; pairs that can't reach the
    k-th best lower bound so far are dropped, the rest are computed exactly and merged.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    _, same = np.unique(np.ascontiguousarray(vectors).view(np.dtype((np.void, vectors.shape[1] * vectors.itemsize))).ravel(),
                        return_inverse=True)
    by_class = np.argsort(same, kind="stable")
    rank = np.arange(len(ids)) - np.searchsorted(same[by_class], same[by_class])
    keep = np.sort(by_class[rank <= k])
    ids, vectors = ids[keep], vectors[keep]

    small = _Quantised(queries)
    floor = np.full((len(queries), k), -np.inf)  # the best lower bounds of each query
    best: list[list[tuple[float, int]]] = [[] for _ in query_ids]
    for start in range(0, len(ids), TILE_ROWS):
        tile_ids, tile = ids[start:start + TILE_ROWS], vectors[start:start + TILE_ROWS]
        low, high = _bounds(small, _Quantised(tile))
        own = query_ids[:, None] == tile_ids
        low[own], high[own] = -np.inf, -np.inf
        floor = np.partition(np.hstack([floor, low]), -k, axis=1)[:, -k:]
        rows, columns = np.nonzero((high >= floor.min(axis=1, keepdims=True)) & ~own)
        scores = _cosine(queries[rows], tile[columns])
        ends = np.searchsorted(rows, np.arange(len(query_ids) + 1))
        for q in np.flatnonzero(np.diff(ends)):
            part = slice(ends[q], ends[q + 1])
            found = best[q] + list(zip((-scores[part]).tolist(), tile_ids[columns[part]].tolist()))
            best[q] = heapq.nsmallest(k, found)
    for q, found in enumerate(best):
        if found:
            yield (np.full(len(found), query_ids[q]), np.array([i for _, i in found]), np.array([-s for s, _ in found]))


def _search(k: int):
    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        rows = table.column("vector").combine_chunks()
        return (table.column("vec_id").to_numpy(),
                rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1))

    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found = []
        if queries.num_rows and candidates.num_rows:
            found = list(nearest_in_block(*matrix(queries), *matrix(candidates), k))
        parts = [np.concatenate(column) for column in zip(*found)] or [np.empty(0)] * 3
        return pa.table({"query_id": pa.array(parts[0], pa.int64()), "vec_id": pa.array(parts[1], pa.int64()),
                         "score": pa.array(parts[2], pa.float64())})
    return search


def nearest_vectors(embeddings: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` nearest other vectors of every query row, by cosine in double precision.

    Reads ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``, nearest first and ties to the smaller vec_id; a query with fewer candidates has
    fewer rows. Vectors that are null or zero or hold null or non-finite components take no
    part, nor do rows without vec_id, and vectors of different length aren't compared. Of rows
    that repeat a vec_id one takes part.

    Queries and candidates are dealt into blocks and every pair of blocks meets in one task, so
    a task's memory is fixed and the work spreads over as many tasks as there are pairs.
    """
    vectors = (embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"),
                                 is_query.alias("asks"))
               .where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & _usable(F.col("vector")))
               .groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks")))
    counts = embeddings.agg(F.count("*").alias("rows"), F.count_if(is_query).alias("queries")).first()
    across, down = -(-counts.queries // QUERY_ROWS) or 1, -(-counts.rows // CANDIDATE_ROWS) or 1

    def dealt(rows: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return (rows.withColumn("size", F.size("vector")).withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))
                .select("size", "across", "down", "vec_id", "vector"))

    queries = dealt(vectors.where("asks"), "across", across, "down", down)
    candidates = dealt(vectors, "down", down, "across", across)
    cell = ["size", "across", "down"]
    found = (queries.groupBy(*cell).cogroup(candidates.groupBy(*cell))
             .applyInArrow(_search(k), "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
