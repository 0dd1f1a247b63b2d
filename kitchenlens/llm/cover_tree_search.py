"""Exact search for the largest inner products with two cover trees.

Queries and rows each go into a cover tree: the points under a node lie within its covering
radius, and each level has about half the radius of the one above. For a pair of nodes the centres'
product and the radii bound every product between them, so the pair is left out when that bound is
below the worst k-th score of the node's queries. What remains is multiplied out.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow.compute  # noqa: F401
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitchenlens.llm.vector_blocks import search, usable_vectors
from kitchenlens.session import cut_lineage, ship_package

LEAF = 256
BRANCHES = 16


class Node(NamedTuple):
    """The points under a node (row numbers), the one at its centre, and how far they reach from it."""

    points: np.ndarray
    centre: int
    radius: float
    children: list[Node]


def cover_tree(vectors: np.ndarray, points: np.ndarray | None = None) -> Node:
    """The cover tree of ``vectors``.

    Children are centred on points far apart, and each point goes to the nearest of them. That
    ends once half the radius covers all points or there are BRANCHES children.
    """
    points = np.arange(len(vectors)) if points is None else points
    away = np.linalg.norm(vectors[points] - vectors[points[0]], axis=1)
    radius = float(away.max())
    if len(points) <= LEAF or not radius:
        return Node(points, int(points[0]), radius, [])
    owner, centres, reach = np.zeros(len(points), int), 1, away
    while reach.max() > radius / 2 and centres < BRANCHES:
        new = np.linalg.norm(vectors[points] - vectors[points[reach.argmax()]], axis=1)
        owner[new < reach] = centres
        reach, centres = np.minimum(reach, new), centres + 1
    parts = [points[owner == c] for c in range(centres)]
    return Node(points, int(points[0]), radius, [cover_tree(vectors, part) for part in parts])


class DualSearch:
    """The ``k`` best rows of each query, kept while pairs of nodes are visited."""

    def __init__(self, query_ids, queries, ids, rows, k: int):
        self.query_ids, self.queries, self.ids, self.rows, self.k = query_ids, queries, ids, rows, k
        self.scores = np.full((len(queries), k), -np.inf)
        self.found = np.full((len(queries), k), np.iinfo("i8").max)
        self.visit(cover_tree(queries), [cover_tree(rows)])

    def visit(self, group: Node, nodes: list[Node]) -> None:
        """Lets the queries of ``group`` meet the rows under ``nodes``, the most promising first."""
        centre, size = self.queries[group.centre], np.linalg.norm(self.queries[group.centre])
        bounds = []
        for node in nodes:
            other = self.rows[node.centre]
            bounds.append(centre @ other + size * node.radius + np.linalg.norm(other) * group.radius
                          + node.radius * group.radius)
        for i in np.argsort(bounds)[::-1]:
            slack = 1e-9 * (1 + abs(bounds[i]))  # for the rounding of lengths
            if bounds[i] + slack < self.scores[group.points, -1].min():
                break
            node = nodes[i]
            if group.children:
                for child in group.children:
                    self.visit(child, node.children or [node])
            elif node.children:
                self.visit(group, node.children)
            else:
                self.multiply(group.points, node.points)

    def multiply(self, queries: np.ndarray, rows: np.ndarray) -> None:
        """Takes the products of all pairs into the best of each query; ties go to the smaller id."""
        scores = self.queries[queries] @ self.rows[rows].T
        scores[self.query_ids[queries][:, None] == self.ids[rows]] = -np.inf
        good = scores >= self.scores[queries, -1:]
        queries, scores, good = queries[good.any(1)], scores[good.any(1)], good[good.any(1)]
        for query, own, some in zip(queries, scores, good, strict=True):
            values = np.concatenate([self.scores[query], own[some]])
            ids = np.concatenate([self.found[query], self.ids[rows[some]]])
            order = np.lexsort((ids, -values))[:self.k]
            self.scores[query], self.found[query] = values[order], ids[order]

    def result(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query ids, row ids and scores."""
        real = np.isfinite(self.scores)
        return np.repeat(self.query_ids, real.sum(1)), self.found[real], self.scores[real]


def largest_products(table: DataFrame, is_query, *, k: int = 20, scale: int = 64) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row of ``table`` where ``is_query`` holds.

    ``table`` needs ``vec_id`` and ``embedding``, whose components x become floor(scale * x). The
    scores are whole numbers, exact up to 2**53. A query's own id is no result. Null and broken
    vectors take no part; fewer than ``k`` others give fewer rows.
    """
    ship_package(table.sparkSession)
    vectors = cut_lineage(usable_vectors(table).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double"))))

    def best(query_ids, queries, ids, rows):
        return DualSearch(query_ids, queries, ids, rows, k).result()

    return search(vectors, vectors.where(is_query), k, True, best).withColumn("score", F.col("score").cast("bigint"))
