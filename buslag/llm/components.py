"""Connected components of a large edge table by alternating stars.

Every round points each node's larger neighbours at its smallest one, then each node and
its smaller neighbours at the smallest of those (Kiveris et al., 2014).  Minima are
pre-aggregated, so a node with very many neighbours is no burden to one task, and
adaptive execution splits its join.  Rounds grow with the logarithm of the longest path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslag.session import materialize


def _point_at_smallest(pairs: DataFrame, larger_only: bool) -> DataFrame:
    """``pairs`` (u, v): neighbours v of u, joined with the smallest of u and its neighbours."""
    lowest = pairs.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    moved = pairs.join(lowest, "u")
    if larger_only:
        return moved.filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(
        lowest.select("u", F.col("m").alias("v")))


def connected(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns a, b) that isn't its component's smallest."""
    state = edges.filter("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    state, seen = materialize(state), None
    while True:
        sign = tuple(state.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if sign == seen or not sign[0]:
            return state.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = sign
        both = state.union(state.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _point_at_smallest(both, larger_only=True).distinct()
        state = materialize(_point_at_smallest(large, larger_only=False).distinct())
