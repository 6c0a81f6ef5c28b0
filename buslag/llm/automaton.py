"""Minimal acyclic automata over words, stored as flat arrays.

``compile_words`` adds sorted words one by one and merges equal tails at once, so the
graph is minimal without ever building the whole tree.  Each word carries a weight;
weights are pushed towards the start and summed along the path, which lets words share
tails although their weights differ.
"""

from __future__ import annotations

import os
from collections import Counter
from itertools import chain
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslag.llm.tokenfiles import text_slices
from buslag.llm.wordids import words_of


class Automaton(NamedTuple):
    """States in order of their number, the start last.  ``edges[s]`` holds (symbol, weight,
    target) and ``finals[s]`` the weight added when a word ends there, or None."""

    finals: list
    edges: list
    offset: int


def compile_words(words: list[str], weights: list[int]) -> Automaton:
    """Build the minimal automaton of strictly ascending ``words``."""
    register: dict[tuple, int] = {}
    path: list[list] = [[None, []]]
    previous = ""

    def close(node: list) -> tuple[int, int]:
        low = min(chain([] if node[0] is None else [node[0]], map(itemgetter(1), node[1])), default=0)
        key = (None if node[0] is None else node[0] - low, tuple((c, w - low, t) for c, w, t in node[1]))
        return register.setdefault(key, len(register)), low

    def close_to(depth: int) -> None:
        while len(path) > depth + 1:
            target, low = close(path.pop())
            path[-1][1].append((previous[len(path) - 1], low, target))

    for word, weight in zip(words, weights):
        close_to(len(os.path.commonprefix([previous, word])))
        path.extend([None, []] for _ in range(len(word) - len(path) + 1))
        path[-1][0] = weight
        previous = word
    close_to(0)
    low = close(path[0])[1]  # the start accepts longer words than any other state, so it is a new one
    return Automaton([final for final, _ in register], [edges for _, edges in register], low)


def _count_words(share: float):
    def count(batches):
        for whole in batches:
            for batch in text_slices(whole, "text"):
                found = Counter(chain.from_iterable(words_of(t) for t in batch.column("text").to_pylist() if t))
                least = share * found.total()
                kept = [(w, n) for w, n in found.items() if n >= least]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())],
                    ["word", "n"])
    return count


def frequent_words(documents: DataFrame, limit: int, longest: int = 32, share: float = 1 / 200_000) -> list[str]:
    """The ``limit`` most frequent white-space separated words of all documents, ascending.

    Each slice of text reports its words that make up at least ``share`` of it.  A word
    with that share of the whole corpus has it in one slice at least, so none is missed,
    and a slice reports at most ``1 / share`` words however large the corpus is.
    """
    rows = (documents.select("text").mapInArrow(_count_words(share), "word string, n long")
            .filter(F.length("word") <= longest)
            .groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(limit).collect())
    return sorted(r.word for r in rows)
