"""Searches a table of vectors in blocks: every block of queries meets every shard of the table.

A task holds one shard and one block, both of bounded size. It returns each query's best rows of
that shard, and the best of all shards follow from these.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FOUND = "query_id bigint, vec_id bigint, score double"

# The table is copied once for every block of queries, so blocks are as large as a task easily holds.
SHARD_BYTES, BLOCK_BYTES = 4 << 20, 16 << 20


def usable_vectors(table: DataFrame, *, with_zero: bool = True) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows of ``table`` that can be compared.

    Left out are null ids, and vectors that are null, empty, hold a null or a component that is not
    finite, or differ in length from most; without ``with_zero`` also those of zeros alone. Of
    rows with the same id the least vector counts.
    """
    vectors = table.select(F.col("vec_id").cast("bigint").alias("vec_id"),
                           F.col("embedding").cast("array<double>").alias("vector")).where(
        "vec_id is not null and size(vector) > 0"
        " and forall(vector, x -> coalesce(not isnan(x) and abs(x) < double('infinity'), false))")
    if not with_zero:
        vectors = vectors.where("exists(vector, x -> x != 0)")
    usual = vectors.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return vectors.where(F.size("vector") == (usual.n if usual else 0)).groupBy("vec_id").agg(
        F.min("vector").alias("vector"))


def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors of a table, by ascending id."""
    ids = table.column("vec_id").to_numpy()
    values = table.column("vector").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    order = np.argsort(ids)
    return ids[order], values[order]


def search(vectors: DataFrame, queries: DataFrame, k: int, largest: bool,
           best: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]],
           *, shard_bytes: int = SHARD_BYTES, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for each of ``queries``: query_id, rank, vec_id, score.

    ``best`` gets the ids and vectors of a block of queries and of a shard, and returns the
    query ids, row ids and scores it found. Ties go to the smaller vec_id.
    """
    def parts(table: DataFrame, most: int) -> int:
        size = table.agg(F.sum(8 * F.size("vector").cast("bigint"))).first()[0] or 0
        return max(1, -(-size // most))

    shards, blocks = parts(vectors, shard_bytes), parts(queries, block_bytes)

    def deal(table: DataFrame, own: str, own_count: int, other: str, other_count: int, query: bool) -> DataFrame:
        return table.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(own_count)).alias(own),
                            F.explode(F.sequence(F.lit(0), F.lit(other_count - 1))).alias(other),
                            F.lit(query).alias("query"))

    def meet(table: pa.Table) -> pa.Table:
        asks = table.column("query").combine_chunks()
        found = [np.zeros(0, "i8"), np.zeros(0, "i8"), np.zeros(0)]
        if 0 < asks.true_count < len(asks):
            found = best(*matrix(table.filter(asks)), *matrix(table.filter(pa.compute.invert(asks))))
        return pa.table([pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()), pa.array(found[2], pa.float64())],
                        names=["query_id", "vec_id", "score"])

    both = deal(vectors, "shard", shards, "block", blocks, False).unionByName(
        deal(queries, "block", blocks, "shard", shards, True))
    found = both.groupBy("shard", "block").applyInArrow(meet, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score") if largest else F.asc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
