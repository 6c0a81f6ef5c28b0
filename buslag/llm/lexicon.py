"""Encode text with a word lexicon compiled into a shared-suffix automaton.

Frequent words of the corpus, spelled exactly as they occur, become a minimal acyclic
automaton.  The number of words that sort before each branch is written on it, so the
sum along a word's path is the word's place in the lexicon, where its token ids are
listed.  The arrays lie in one file that Spark sends to every executor and all workers
of a machine map into memory.  Words outside the lexicon are merged exactly by the
tokenizer's own rules, so the ids never depend on what the lexicon holds.

Nulls: a null text is an empty text and has no ids.  Repeated rows are encoded each.
An empty table gives an empty lexicon and an empty result.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslag.llm.automaton import compile_words, frequent_words
from buslag.llm.tokenfiles import text_slices
from buslag.llm.wordids import piece_encoder, words_of

LEXICON_WORDS = 100_000
_OPEN: dict[str, "Lexicon"] = {}


def lexicon_array(words: list[str], ids: list[bytes]) -> np.ndarray:
    """One flat array: sizes, then edge keys, targets, skips, end marks, id offsets and ids."""
    graph = compile_words(words, [0] * len(words))
    reach, keys, targets, skips = [], [], [], []
    for state, (final, edges) in enumerate(zip(graph.finals, graph.edges)):
        below = int(final is not None)
        for symbol, _, target in edges:
            keys.append(state << 21 | ord(symbol))
            targets.append(target)
            skips.append(below)
            below += reach[target]
        reach.append(below)
    ends = np.array([f is not None for f in graph.finals])
    offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])])
    values = np.frombuffer(b"".join(ids), "<u4")
    parts = [np.asarray(p, np.int64) for p in (keys, targets, skips, ends, offsets, values)]
    return np.concatenate([np.array([len(p) for p in parts], np.int64), *parts])


class Lexicon:
    """Looks words up in the mapped arrays, all words of a batch at once."""

    def __init__(self, data: np.ndarray):
        cuts = np.cumsum([6, *data[:6]])
        (self.keys, self.targets, self.skips, self.ends, self.offsets,
         self.ids) = (data[a:b] for a, b in zip(cuts[:-1], cuts[1:]))

    def find(self, words: list[str]) -> np.ndarray:
        """Each word's place in the lexicon, or -1."""
        place = np.full(len(words), -1)
        if not len(self.keys) or not words:
            return place
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.int64)
        lane = np.arange(len(words))
        at = np.cumsum(lengths) - lengths
        state = np.full(len(words), len(self.ends) - 1)
        total = np.zeros(len(words), np.int64)
        step = 0
        while len(lane):
            done = lengths[lane] == step
            ended = done & (self.ends[state] == 1)
            place[lane[ended]] = total[ended]
            lane, state, total = lane[~done], state[~done], total[~done]
            key = state << 21 | codes[at[lane] + step]
            edge = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            known = self.keys[edge] == key
            lane, edge = lane[known], edge[known]
            state, total = self.targets[edge], total[known] + self.skips[edge]
            step += 1
        return place


def _open(name: str) -> Lexicon:
    if name not in _OPEN:
        _OPEN.clear()
        _OPEN[name] = Lexicon(np.load(SparkFiles.get(name), mmap_mode="r"))
    return _OPEN[name]


def share_array(spark, data: np.ndarray, purpose: str) -> str:
    """Send an array to every executor, present and future; returns the name to open it by."""
    name = f"{purpose}-{uuid.uuid4().hex}.npy"
    path = os.path.join(tempfile.mkdtemp(prefix="buslag-"), name)
    np.save(path, data)
    spark.sparkContext.addFile(path)
    return name


def _encode(name: str, tokenizer: str):
    def encode(batches):
        lexicon, merger = _open(name), piece_encoder(tokenizer)
        for whole in batches:
            for batch in text_slices(whole, "text"):
                texts = [words_of(t) if t else [] for t in batch.column("text").to_pylist()]
                words = list(set().union(*texts))
                places = lexicon.find(words)
                found = np.maximum(places, 0)
                stored = np.ascontiguousarray(lexicon.ids).astype("<u4").tobytes() if len(lexicon.ids) else b""
                starts, ends = (lexicon.offsets[found] * 4).tolist(), (lexicon.offsets[found + (places >= 0)] * 4).tolist()
                ids = {w: stored[a:b] if p >= 0 else merger.piece(w)
                       for w, p, a, b in zip(words, places.tolist(), starts, ends)}
                rows = [b"".join(map(ids.__getitem__, t)) for t in texts]
                offsets = np.concatenate([[0], np.cumsum([len(r) // 4 for r in rows])]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(rows), "<u4").astype(np.int32, copy=False))
                yield batch.append_column("ids", pa.ListArray.from_arrays(pa.array(offsets), values))
    return encode


def encode_documents(documents: DataFrame, tokenizer: str, words: int = LEXICON_WORDS) -> DataFrame:
    """``doc_id``, ``text`` and the ``ids`` of each whole text.

    Counts the words of all documents first and compiles the ``words`` most frequent.
    """
    merger = piece_encoder(tokenizer)
    frequent = frequent_words(documents, words)
    name = share_array(documents.sparkSession, lexicon_array(frequent, [merger.piece(w) for w in frequent]), "lexicon")
    return (documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInArrow(_encode(name, tokenizer), f"doc_id {dict(documents.dtypes)['doc_id']}, text string, ids array<int>"))


def _digests(tokenizer: str):
    def digest(batches):
        library = piece_encoder(tokenizer).tokenizer
        tokens = np.array([library.id_to_token(i) for i in range(library.get_vocab_size())], object)
        for batch in batches:
            lists = batch.column("ids")
            values, ends = np.asarray(lists.values).astype("<u4", copy=False), np.asarray(lists.offsets).tolist()
            rows = [values[a:b] for a, b in zip(ends[:-1], ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(r) for r in rows], pa.int64()),
                 pa.array([hashlib.sha256(r).hexdigest() for r in rows], pa.string()),
                 pa.array([hashlib.sha256(" ".join(tokens[r].tolist()).encode()).hexdigest() for r in rows], pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])
    return digest


def decode_digests(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Decode each document's ids (tokens joined by spaces) and digest the ids and the decoded text."""
    return encoded.select("doc_id", "ids").mapInArrow(
        _digests(tokenizer), f"doc_id {dict(encoded.dtypes)['doc_id']}, n_tokens long, ids_sha256 string, decoded_sha256 string")
