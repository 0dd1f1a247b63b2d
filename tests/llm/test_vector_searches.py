"""Vector searches on enough made-up rows for the trees, the index and the blocks to matter."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from kitchenlens.llm import cover_tree_search, permutation_index, vector_blocks


def clustered(n, dimensions, seed=5):
    """Whole-number vectors around 30 centres, with repeated rows."""
    rng = np.random.default_rng(seed)
    x = np.floor(rng.normal(size=(30, dimensions)) * 300)[rng.integers(30, size=n)] + rng.integers(-9, 10, size=(n, dimensions))
    x[n // 2:n // 2 + 5] = x[0]
    return x


def best_products(x, queries, k):
    scores = x[queries] @ x.T
    scores[np.arange(len(queries)), queries] = -np.inf
    return {(q, i, row[i]) for q, row in zip(queries, scores, strict=True) for i in np.lexsort((np.arange(len(x)), -row))[:k]}


def test_cover_trees_leave_pairs_out_and_lose_nothing(monkeypatch):
    x, multiplied = clustered(6000, 3), []
    multiply = cover_tree_search.DualSearch.multiply
    monkeypatch.setattr(cover_tree_search.DualSearch, "multiply", lambda self, queries, rows: (
        multiplied.append(len(queries) * len(rows)), multiply(self, queries, rows)))
    queries = np.arange(0, 6000, 4)
    found = cover_tree_search.DualSearch(queries, x[queries], np.arange(6000), x, 7).result()
    assert set(zip(*found, strict=True)) == best_products(x, queries, 7)
    assert sum(multiplied) < len(queries) * len(x) / 2


def test_many_blocks_and_shards_give_the_same_rows(spark):
    x = clustered(400, 3)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, vector array<double>")
    asks = table.where(F.col("vec_id") % 3 == 0)
    rows = vector_blocks.search(table, asks, 5, True, lambda *both: cover_tree_search.DualSearch(*both, 5).result(),
                                shard_bytes=3000, block_bytes=1500).collect()
    assert {(r.query_id, r.vec_id, r.score) for r in rows} == best_products(x, np.arange(0, 400, 3), 5)
    assert sorted(r["rank"] for r in rows if r.query_id == 3) == [1, 2, 3, 4, 5]


def test_permutation_index_finds_neighbours_among_a_tenth_of_the_rows(spark):
    x = np.random.default_rng(2).normal(size=(3000, 6))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = permutation_index.nearest_neighbours(table, F.col("vec_id") % 50 == 0, pivots=128, length=32, share=0.1, least=10)
    found = {(r.query_id, r.vec_id) for r in found.collect()}
    right = {(q, i) for q in range(0, 3000, 50)
             for i in sorted(set(range(3000)) - {q}, key=lambda i: ((x[i] - x[q]) ** 2).sum())[:10]}
    assert len(found & right) >= 0.9 * len(right) and len(found) == len(right)
