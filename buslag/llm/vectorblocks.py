"""Search a growing query set against all vectors, block by block.

Vectors and queries are dealt into blocks of a bounded size by a hash of their id, and
every pair of a query block and a vector block is one task's work.  Each pair returns
its best ``k`` per query; a window keeps the best of those.  No task ever holds more
than two blocks, whatever the tables' sizes and however often a vector repeats.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VECTOR_ROWS = 8192
QUERY_ROWS = 2048


def finite_vectors(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``v`` as doubles, without vectors that are null, empty or hold a null or non-finite component."""
    v = F.col(vector).cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return table.filter((F.size(v) > 0) & fine).select(F.col("vec_id").cast("long").alias("vec_id"), v.alias("v"))


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and the matching rows."""
    ids = table.column("vec_id").to_numpy()
    rows = table.column("v").combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    return ids[order], rows[order]


def nearest(vectors: DataFrame, queries: DataFrame, k: int, search: Callable, score_type: str) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's ``k`` best vectors other than itself.

    ``search(query_ids, queries, ids, vectors, k)`` returns three arrays (place of the
    query, vector id, score) that hold each query's ``k`` best of the block.  Vectors are
    only compared with queries of the same length.
    """
    n_blocks = -(-max(vectors.count(), 1) // VECTOR_ROWS)
    n_query_blocks = -(-max(queries.count(), 1) // QUERY_ROWS)

    def dealt(table: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return table.select("vec_id", "v", F.size("v").alias("length"),
                            F.pmod(F.xxhash64("vec_id"), F.lit(n_own)).cast("int").alias(own),
                            F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    def pair(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            found = [np.empty(0, np.int64)] * 3
        else:
            query_ids, rows = _matrix(left)
            place, ids, scores = search(query_ids, rows, *_matrix(right), k)
            found = [query_ids[place], ids, scores]
        kind = pa.int64() if score_type == "long" else pa.float64()
        return pa.table([pa.array(found[0], pa.int64()), pa.array(found[1], pa.int64()),
                         pa.array(found[2]).cast(kind)], ["query_id", "vec_id", "score"])

    keys = ["query_block", "block", "length"]
    found = (dealt(queries, "query_block", n_query_blocks, "block", n_blocks).groupBy(*keys)
             .cogroup(dealt(vectors, "block", n_blocks, "query_block", n_query_blocks).groupBy(*keys))
             .applyInArrow(pair, f"query_id long, vec_id long, score {score_type}"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        kth = np.partition(scores, len(scores) - k)[len(scores) - k]
        kept = np.flatnonzero(scores >= kth)
    else:
        kept = np.arange(len(scores))
    return kept[np.lexsort((ids[kept], -scores[kept]))][:k]
