"""Approximate nearest neighbours by a permutation index.

Pivots are vectors drawn from the table. A vector is represented by its nearest pivots in order,
and posted with its place in that order in the inverted file of each. Vectors close to a query see
the pivots in much the same order, so the files of the query's pivots rank all vectors by
Spearman's footrule distance. The best of that ranking are measured exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute  # noqa: F401
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenlens.llm.vector_blocks import search, usable_vectors
from kitchenlens.session import cut_lineage, ship_package


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, length: int) -> np.ndarray:
    """The numbers of the ``length`` nearest pivots of each vector, nearest first."""
    return np.argsort((pivots ** 2).sum(1) - 2 * vectors @ pivots.T, axis=1, kind="stable")[:, :length]


def nearest_neighbours(table: DataFrame, is_query, *, k: int = 10, pivots: int = 256, length: int = 64,
                       share: float = 0.2, least: int = 1000) -> DataFrame:
    """The ``k`` nearest rows by Euclidean distance found for each row of ``table`` where ``is_query`` holds.

    ``table`` needs ``vec_id`` and ``embedding``. A query's own id is no neighbour. ``share`` of each
    shard, but at least ``least`` rows, is measured exactly, together with all that tie with
    the last of these. Pivots are a sample of at most ``pivots`` different vectors; every row is
    indexed. Null, zero and broken vectors take no part; fewer than ``k`` others give fewer rows.
    """
    ship_package(table.sparkSession)
    vectors = cut_lineage(usable_vectors(table, with_zero=False))
    drawn = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(4 * pivots).collect()
    points = np.array(list(dict.fromkeys(tuple(row.vector) for row in drawn)))[:pivots]

    def best(query_ids, queries, ids, rows):
        size = min(length, len(points))
        posted = nearest_pivots(rows, points, size)
        by_pivot = np.argsort(posted, axis=None, kind="stable")
        ends = np.searchsorted(posted.ravel()[by_pivot], np.arange(len(points) + 1))
        row, place = by_pivot // size, by_pivot % size
        out = []
        for query_id, query, order in zip(query_ids, queries, nearest_pivots(queries, points, size), strict=True):
            # The footrule distance falls by twice this sum over the pivots that both have.
            near = np.zeros(len(ids), "i8")
            for at, pivot in enumerate(order):
                posting = slice(ends[pivot], ends[pivot + 1])
                near[row[posting]] += size - np.maximum(at, place[posting])
            near[ids == query_id] = -1
            count = min(len(ids), max(least, int(share * len(ids))))
            chosen = np.flatnonzero((near >= max(0, np.partition(near, -count)[-count])))
            distance = np.sqrt(((rows[chosen] - query) ** 2).sum(1))
            first = np.lexsort((ids[chosen], distance))[:k]
            out.append((np.full(len(first), query_id), ids[chosen[first]], distance[first]))
        return [np.concatenate(column) for column in zip(*out)]

    return search(vectors, vectors.where(is_query), k, False, best)
