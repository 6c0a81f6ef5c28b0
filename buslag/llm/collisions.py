"""Approximate nearest neighbours by counting collisions of single projections.

Every block keeps its vectors sorted along random lines.  On each line a query opens a
window around its own projection; a vector inside the window collides with the query
there.  If too few vectors collide on enough lines, all windows widen (the same sorted
arrays act as hash tables of wider buckets) and the counts go on.  Vectors that reach the
threshold are then compared exactly in double precision.

Window edges lie on marks along each sorted array.  What lies before each mark is kept as
a row of zeros and ones, so a window's collisions are the difference of two rows.

Inner products are searched as distances: a further component lifts all vectors of a
block to the same length.  Vectors that are null, all zero or hold null or non-finite
components take no part; equal vectors and ties are all verified and ties go to the
smaller id.  An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslag.llm.vectorblocks import best_of, finite_vectors, nearest

LINES = 120
MARKS = 32
THRESHOLD = 0.62  # share of the lines on which a verified vector collides
WIDEN = 1.1
ENOUGH = 0.12  # widen until this share of a block, and 8 k vectors, reach the threshold


class SortedLines:
    """A block's vectors along ``LINES`` random directions."""

    def __init__(self, vectors: np.ndarray, seed: int = 7):
        length = np.linalg.norm(vectors, axis=1)
        self.length = float(length.max())
        lift = np.sqrt(np.maximum(self.length ** 2 - length ** 2, 0))
        self.half = self.length / 2
        self.lines = np.random.default_rng(seed).standard_normal((vectors.shape[1] + 1, LINES))
        spots = np.column_stack([vectors, lift]) @ self.lines
        n = len(vectors)
        marks = np.linspace(0, n, MARKS + 1).astype(np.int64)
        rank = np.empty((n, LINES), np.int64)
        np.put_along_axis(rank, np.argsort(spots, axis=0), np.arange(n)[:, None], axis=0)
        self.edges = np.sort(spots, axis=0)[np.minimum(marks, n - 1)]
        rank = np.ascontiguousarray(rank.T)
        self.before = np.stack([rank < m for m in marks], axis=1).view(np.uint8)  # line, mark, vector

    def candidates(self, query: np.ndarray, least: int) -> np.ndarray:
        """Vectors that collide with the query on enough lines, at least ``least`` of them."""
        query = query * (self.length / np.linalg.norm(query))
        spots = query @ self.lines[:-1]
        line, need, half = np.arange(LINES), int(THRESHOLD * LINES), self.half
        while True:
            low = (self.edges[1:] <= spots - half).sum(axis=0)
            high = MARKS - (self.edges[:-1] >= spots + half).sum(axis=0)
            inside = np.maximum(high, low)
            # Counts stay below 256, so sums of bytes are enough.
            counts = (self.before[line, inside].sum(axis=0, dtype=np.uint8)
                      - self.before[line, low].sum(axis=0, dtype=np.uint8))
            found = np.flatnonzero(counts >= need)
            if len(found) >= least or (low.max() == 0 and high.min() == MARKS):
                self.half = half / WIDEN  # the next query starts a step below this width
                return found
            half *= WIDEN


def collision_search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """Each query's ``k`` largest inner products among the vectors that collide often."""
    index = SortedLines(vectors)
    least = min(len(vectors), int(8 * k + ENOUGH * len(vectors)))
    places, found, scores = [], [], []
    for place, (query_id, query) in enumerate(zip(query_ids, queries)):
        near = index.candidates(query, least)
        near = near[ids[near] != query_id]
        score = vectors[near] @ query
        best = best_of(score, ids[near], k)
        places.append(np.full(len(best), place))
        found.append(ids[near[best]])
        scores.append(score[best])
    return np.concatenate(places), np.concatenate(found), np.concatenate(scores)


def similar_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score`` of each query's ``k`` nearest found."""
    def usable(table: DataFrame) -> DataFrame:
        return finite_vectors(table).filter(F.exists("v", lambda x: x != 0))
    return nearest(usable(vectors), usable(queries), k, collision_search, "double")
