"""Exact k largest inner products by reading sorted lists with score bounds.

For a block of vectors, each dimension is a list of the block's values in
order.  A query reads the lists from the end that helps its score most: the
largest values where its own component is positive, the smallest where it is
negative.  After reading to some depth, every vector has a lower and an upper
bound: read components count exactly, unread ones lie between the last value
read and the list's far end.  Vectors whose upper bound is below the k-th
best lower bound cannot qualify; when few others remain, their scores are
resolved, else the lists are read further.  No vector is looked up before
that last step.

Queries and vectors meet block against block, so neither side is ever held
whole, and each block hands on only k vectors per query.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapselens.runtime import ship_library

# Vectors and queries that meet in one task step.
BLOCK_VECTORS = 1024
BLOCK_QUERIES = 1024
# Shares of the lists to read before the bounds are compared.
DEPTHS = (0.8, 0.9, 0.95, 1.0)


def usable_vector(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    def bad(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    return vector.isNotNull() & ~F.exists(vector, bad)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of one array; shorter ones get zeros at the end."""
    out = np.zeros((len(vectors), width))
    lengths = np.diff(vectors.offsets.to_numpy())
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def qualifying(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (query, vector) of all pairs that may be among the k best of their query.

    ``own`` marks pairs that don't count.  Pairs tied with the k-th best are
    included.
    """
    n = len(vectors)
    lists = np.sort(vectors, axis=0)[::-1]
    rank = np.empty_like(vectors, dtype=np.int64)
    np.put_along_axis(rank, np.argsort(-vectors, axis=0, kind="stable"), np.arange(n)[:, None], axis=0)
    gain, loss = np.maximum(queries, 0), np.minimum(queries, 0)
    for share in DEPTHS:
        depth = max(1, int(n * share))
        top, bottom = rank < depth, rank >= n - depth
        read = np.hstack([vectors * top, vectors * bottom, ~top, ~bottom])
        upper = np.hstack([gain, loss, gain * lists[depth - 1], loss * lists[n - depth]]) @ read.T
        lower = np.hstack([gain, loss, gain * lists[-1], loss * lists[0]]) @ read.T
        lower[own], upper[own] = -np.inf, -np.inf
        bar = np.partition(lower, max(n - k, 0), axis=1)[:, max(n - k, 0)]
        open_pairs = (upper >= bar[:, None]) & ~own
        # Lists read to their end leave only ties open.
        if depth == n or open_pairs.sum() <= 4 * k * len(queries):
            break
    return np.nonzero(open_pairs)


def _one_per_id(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each id once, with the smallest of its vectors."""
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*vectors.T[::-1], ids))
        ids, vectors = ids[order], vectors[order]
        ids, first = np.unique(ids, return_index=True)
        vectors = vectors[first]
    return ids, vectors


def _block_search(k: int) -> Callable:
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        found: list[list[np.ndarray]] = [[np.empty(0, np.int64)] for _ in names]
        if queries.num_rows and vectors.num_rows:
            q_lists, v_lists = (t["vector"].combine_chunks() for t in (queries, vectors))
            width = max(int(np.diff(x.offsets.to_numpy()).max()) for x in (q_lists, v_lists))
            q_ids, q_all = _one_per_id(queries["id"].to_numpy(), _matrix(q_lists, width))
            v_ids, v = _one_per_id(vectors["id"].to_numpy(), _matrix(v_lists, width))
            for at in range(0, len(q_all), 256):
                q, ids = q_all[at : at + 256], q_ids[at : at + 256]
                i, j = qualifying(q, v, ids[:, None] == v_ids, k)
                score = (q[i] * v[j]).sum(1).astype(np.int64)
                order = np.lexsort((v_ids[j], -score, i))
                i, j, score = i[order], j[order], score[order]
                place = np.arange(len(i)) - np.searchsorted(i, i)
                best = place < k
                for column, values in zip(found, (ids[i], v_ids[j], score)):
                    column.append(values[best])
        return pa.table({name: pa.array(np.concatenate(column), pa.int64()) for name, column in zip(names, found)})

    return search


def search_top_k(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query.

    Both tables have ``id`` (long) and ``vector`` (array of long).  Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller id, a query never finds its own id, and fewer than ``k`` others
    give fewer rows.  An id that several rows share counts once, with the smallest
    of its vectors.  Rows without an id or vector take no part.  A shorter
    vector counts as having zeros at its end.  Scores are exact below 2**53.
    """
    ship_library(vectors.sparkSession)
    there = F.col("id").isNotNull() & F.col("vector").isNotNull()
    queries, vectors = queries.where(there).select("id", "vector"), vectors.where(there).select("id", "vector")
    n_queries, n_vectors = (max(1, -(-t.count() // size)) for t, size in
                            ((queries, BLOCK_QUERIES), (vectors, BLOCK_VECTORS)))

    def blocks(table: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        spread = F.pmod(F.xxhash64("id"), F.lit(n_own))
        others = F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        return table.withColumn(own, spread.cast("int")).withColumn(other, others)

    left = blocks(queries, "query_block", n_queries, "vector_block", n_vectors).groupBy("query_block", "vector_block")
    right = blocks(vectors, "vector_block", n_vectors, "query_block", n_queries).groupBy("query_block", "vector_block")
    near = left.cogroup(right).applyInArrow(_block_search(k), "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        near.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
