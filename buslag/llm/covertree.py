"""Exact search for the largest inner products with two cover trees.

Queries and vectors are indexed by trees whose nodes know a centre and a covering
radius, the distance from the centre to their farthest member.  For a pair of nodes no
inner product can exceed ``q.x + rq |x| + rx |q| + rq rx``; the pair is skipped when that
stays under the worst k-th score among the node's queries.  Node pairs are followed
largest bound first, so good scores come early.

Vectors that are null or hold null or non-finite components take no part.  Equal
vectors lie in a node of radius zero; ties go to the smaller id.  Fewer than ``k``
candidates give fewer rows, and an empty table none.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslag.llm.vectorblocks import finite_vectors, nearest

LEAF = 1024
CHILDREN = 16


@dataclass
class Node:
    members: np.ndarray
    centre: np.ndarray
    radius: float
    children: list[Node] = field(default_factory=list)
    norm: float = 0.0

    def __post_init__(self):
        self.norm = float(np.linalg.norm(self.centre))


def build(rows: np.ndarray, leaf: int = LEAF) -> Node:
    """Cover tree: a node's children are centres more than half its radius apart, or the
    ``CHILDREN`` farthest-first centres where that many don't cover it; members go to the nearest."""
    def grow(members: np.ndarray, centre: np.ndarray) -> Node:
        away = np.linalg.norm(rows[members] - centre, axis=1)
        node = Node(members, centre, float(away.max()) * (1 + 1e-12))
        if len(members) <= leaf or node.radius == 0:
            return node
        nearest_so_far, owner = away, np.zeros(len(members), np.int64)
        centres = [centre]
        while len(centres) < CHILDREN and nearest_so_far.max() > node.radius / 2:
            centres.append(rows[members[int(nearest_so_far.argmax())]])
            distance = np.linalg.norm(rows[members] - centres[-1], axis=1)
            closer = distance < nearest_so_far
            owner[closer] = len(centres) - 1
            nearest_so_far = np.where(closer, distance, nearest_so_far)
        node.children = [grow(members[owner == k], c) for k, c in enumerate(centres) if (owner == k).any()]
        return node
    return grow(np.arange(len(rows)), rows[0])


def dual_search(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """Each query's ``k`` largest inner products; scores of whole numbers are exact."""
    worst = np.full(len(queries), -np.inf)
    top = np.full((len(queries), k), -np.inf)
    hits: list[tuple] = []

    def bound(q: Node, x: Node) -> float:
        most = float(q.centre @ x.centre) + q.radius * x.norm + x.radius * q.norm + q.radius * x.radius
        return most + 1e-9 * (1 + abs(most))

    def compare(q: Node, x: Node) -> None:
        scores = queries[q.members] @ vectors[x.members].T
        scores[query_ids[q.members][:, None] == ids[x.members][None, :]] = -np.inf
        better = scores.max(axis=1) >= worst[q.members]
        rows, scores = q.members[better], scores[better]
        merged = np.concatenate([top[rows], scores], axis=1)
        top[rows] = np.partition(merged, merged.shape[1] - k, axis=1)[:, -k:]
        worst[rows] = top[rows].min(axis=1)
        least = worst[rows][:, None]
        tied = scores == least  # members are in order of id, so the first k ties are enough
        kept = (scores > least) | (tied & (np.cumsum(tied, axis=1) <= k))
        row, column = np.nonzero(kept & (scores > -np.inf))
        hits.append((rows[row], x.members[column], scores[row, column]))

    q, x = build(queries), build(vectors)
    waiting, order = [(-bound(q, x), 0, q, x)], 0
    while waiting:
        most, _, q, x = heapq.heappop(waiting)
        if -most < worst[q.members].min():
            continue
        if not q.children and not x.children:
            compare(q, x)
            continue
        split_query = q.children and (not x.children or q.radius > x.radius)
        for a, b in ((c, x) for c in q.children) if split_query else ((q, c) for c in x.children):
            order += 1
            heapq.heappush(waiting, (-bound(a, b), order, a, b))
    place, column, score = (np.concatenate(part) for part in zip(*hits))
    order = np.lexsort((ids[column], -score, place))
    place, column, score = place[order], column[order], score[order]
    rank = np.arange(len(place)) - np.searchsorted(place, place)
    return place[rank < k], ids[column[rank < k]], score[rank < k]


def exact_top(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """``k`` highest integer inner products of vectors rounded down to ``1 / scale``.

    Sums stay exact up to 2^53; rounded components must be small enough for that.
    """
    def whole(table: DataFrame) -> DataFrame:
        return finite_vectors(table).withColumn(
            "v", F.transform("v", lambda x: F.floor(x * F.lit(float(scale))).cast("double")))
    return nearest(whole(vectors), whole(queries), k, dual_search, "long")
