"""Phrases whose words belong together, such as names and set expressions.

Two passes find every frequent phrase without keeping all phrases of a corpus.  The first
hashes the phrases of each slice of text and deals the hashes into groups.  One mergeable
Misra-Gries summary per group holds more counters than the group's phrases divided by the
least count, so it loses no phrase with that count.  What survives sets bits of a filter of
fixed size.  The second pass counts, by their text, only phrases whose bit is set; a wrong
bit costs time, never a result.

Text is lower-cased (A-Z only) and cut into pieces at ``. , ; : ! ?`` and line ends, and
pieces into words at blanks and tabs.  Phrases never cross pieces, languages or documents.

Nulls: a null text is empty and a null language counts as ``und``.  Repeated rows count each,
and an empty table gives an empty result.  Columns other than ``lang`` and ``text`` are ignored.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from buslag.llm.tokenfiles import text_slices
from buslag.session import materialize

CUT = b"."  # stands for every border between pieces; no word holds it
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + b".,;:!?\r\v\f", bytes(range(97, 123)) + b"\n" * 9)
FILTER_BITS = 27  # the filter takes 16 MB, however large the corpus is
LEAST_GROUP_BITS = 10
COUNTERS = 4_000_000  # aimed at for one summary; there are as many groups as that takes
HELD_PHRASES = 3_000_000
HELD_TEXTS = 300_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Hashes of words by their bytes, 0 for a border; forgotten when there are too many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 250_000:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word) | 1 if word != CUT else 0
        return found


def words_by_language(batches) -> Iterator[tuple[str, list[bytes]]]:
    """The words of each slice of text, with borders between pieces and texts."""
    for whole in batches:
        for batch in text_slices(whole, "text"):
            texts = defaultdict(list)
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                texts[lang].append(text.encode())
            for lang, found in texts.items():
                yield lang, b"\n".join(found).translate(_PLAIN).replace(b"\n", b" . ").split()


def phrase_hashes(lang: str, words: list[bytes], hashes: WordHashes, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per length: the hash of the phrase starting at each word, and whether no border cuts it."""
    word = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    phrase, whole = np.full(len(words) + 1, xxhash.xxh3_64_intdigest(lang), np.uint64), np.ones(len(words) + 1, bool)
    for length in range(1, min(longest, len(words)) + 1):
        phrase = ((phrase[:-1] ^ phrase[:-1] >> np.uint64(32)) + word[length - 1:]) * _MULTIPLIER
        whole = whole[:-1] & (word[length - 1:] != 0)
        yield length, phrase, whole


def _hash_counts(longest: int, group_bits: int):
    """Counted hashes of each slice, one row per group: 32 bits a hash, the rest is the group's number."""
    def deal(held: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(held) >> np.uint64(32 - group_bits), return_counts=True)
        groups, first = np.unique(keys >> np.uint64(32), return_index=True)
        ends = np.append(first, len(keys))[1:]
        low, counts = keys.astype("<u4"), counts.astype("<u4")
        return pa.RecordBatch.from_arrays([
            pa.array(groups.astype(np.int64)), pa.array(np.add.reduceat(counts, first, dtype=np.int64)),
            pa.array([low[a:b].tobytes() for a, b in zip(first, ends)], pa.binary()),
            pa.array([counts[a:b].tobytes() for a, b in zip(first, ends)], pa.binary())], ["part", "mass", "keys", "counts"])

    def count(batches):
        hashes, held, n = WordHashes(), [], 0
        for lang, words in words_by_language(batches):
            for _, phrase, whole in phrase_hashes(lang, words, hashes, longest):
                held.append(phrase[whole])
                n += len(held[-1])
            if n >= HELD_PHRASES:
                yield deal(held)
                held, n = [], 0
        if n:
            yield deal(held)
    return count


class Summary:
    """A Misra-Gries summary: ``size`` counters, each too low by at most ``taken``."""

    def __init__(self, size: int):
        self.size, self.taken, self.n = size, 0, 0
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.parts.append((keys, counts.astype(np.int64)))
        self.n += len(keys)
        if self.n > 2 * self.size + 1000:
            self.merge()

    def merge(self) -> tuple[np.ndarray, np.ndarray]:
        """Add equal keys up; if too many are left, take the largest count without a counter off all."""
        keys, counts = (np.concatenate(x) for x in zip(*self.parts))
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        keys, counts = keys[first], np.add.reduceat(counts, first)
        if len(keys) > self.size:
            least = np.partition(counts, -self.size - 1)[-self.size - 1]
            self.taken += int(least)
            keys, counts = keys[counts > least], counts[counts > least] - least
        self.parts, self.n = [(keys, counts)], len(keys)
        return keys, counts


def _frequent_bits(least: int, group_bits: int):
    """Each group's part of the filter, from the summary of its counted hashes."""
    width = FILTER_BITS - group_bits

    def bits(part: int, summary: Summary) -> pa.RecordBatch:
        keys, counts = summary.merge()
        flags = np.zeros(1 << width, bool)
        flags[keys[counts + summary.taken >= least] >> np.uint32(32 - width)] = True
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array([np.packbits(flags).tobytes()], pa.binary())], ["part", "bits"])

    def merge(batches):
        current, summary = None, None
        for batch in batches:
            for part, total, keys, counts in zip(*(batch.column(c).to_pylist() for c in ("part", "total", "keys", "counts"))):
                if part != current:
                    if summary:
                        yield bits(current, summary)
                    current, summary = part, Summary(total // least + 1)
                summary.add(np.frombuffer(keys, "<u4"), np.frombuffer(counts, "<u4"))
        if summary:
            yield bits(current, summary)
    return merge


def _count_frequent(shared, longest: int):
    """Text and count of the phrases whose bit is set; a row without a phrase counts a language's words."""
    def rows(found: dict[str, Counter]) -> pa.RecordBatch:
        flat = [(lang, None if p is None else p.decode(), n) for lang, counts in found.items() for p, n in counts.items()]
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in flat], t) for k, t in enumerate((pa.string(), pa.string(), pa.int64()))],
                                          ["lang", "phrase", "n"])

    def count(batches):
        bits, hashes, found = np.frombuffer(shared.value, np.uint8), WordHashes(), defaultdict(Counter)
        for lang, words in words_by_language(batches):
            counts = found[lang]
            for length, phrase, whole in phrase_hashes(lang, words, hashes, longest):
                if length == 1:
                    counts[None] += int(whole.sum())
                at = phrase >> np.uint64(64 - FILTER_BITS)
                known = whole & (bits[at >> np.uint64(3)] >> (np.uint64(7) - (at & np.uint64(7))).astype(np.uint8) & 1).astype(bool)
                counts.update(b" ".join(words[k:k + length]) for k in np.flatnonzero(known).tolist())
            if sum(map(len, found.values())) >= HELD_TEXTS:
                yield rows(found)
                found.clear()
        yield rows(found)
    return count


def frequent_phrases(documents: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang, phrase, n`` of every phrase of up to ``longest`` words with ``least`` places or more.

    A row with a null phrase holds the number of the language's words.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    # A word takes two bytes at least, so this is no less than the number of phrases.
    group_bits = min(max(LEAST_GROUP_BITS, (size * longest // (2 * least * COUNTERS)).bit_length()), FILTER_BITS - 3)
    dealt = texts.mapInArrow(_hash_counts(longest, group_bits), "part long, mass long, keys binary, counts binary")
    summed = dealt.withColumn("total", F.sum("mass").over(Window.partitionBy("part")))
    parts = summed.select("part", "total", "keys", "counts").mapInArrow(_frequent_bits(least, group_bits), "part long, bits binary")
    width = 1 << (FILTER_BITS - group_bits - 3)
    bits = bytearray(1 << (FILTER_BITS - 3))
    for row in parts.toLocalIterator():
        bits[row.part * width:(row.part + 1) * width] = row.bits
    counted = texts.mapInArrow(_count_frequent(spark.sparkContext.broadcast(bytes(bits)), longest), "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).filter(F.col("phrase").isNull() | (F.col("n") >= least))


def _wide(value: str | Column) -> Column:
    """A count as a decimal, as products of counts may pass 64 bits."""
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(20,0)")


def collocations(documents: DataFrame, longest: int = 4, least: int = 30, top: int = 2000, covered: int = 80) -> DataFrame:
    """The ``top`` phrases of two words or more of each language, by how firmly their words hold together.

    A phrase with ``a`` places is cut in two; the parts occur ``l`` and ``r`` times on their own.
    Its score is floor(2,000,000 a / (l + r)), a million if the parts never occur apart, at the cut where it's lowest
    (the first of equal ones).  A phrase goes if a longer frequent one around it has ``covered``
    percent of its places.  ``n`` is the number of the language's words.
    """
    counts = materialize(frequent_phrases(documents, longest, least))
    words = F.split("phrase", " ")
    known = counts.filter("phrase is not null")
    candidates = known.filter(F.size(words) > 1).select("lang", "phrase", F.col("n").alias("a"), words.alias("words"))

    def part(first: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", first, length), " ")

    size, k = F.size("words"), F.col("k")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1))).select(
        "lang", "phrase", "a", "k", part(F.lit(1), k).alias("left"), part(k + 1, size - k).alias("right"))
    cuts = (cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
            .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"]))
    score = F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    lengths = F.filter(F.sequence(F.lit(2), F.lit(longest)), lambda m: m < size)
    inner = F.flatten(F.transform(lengths, lambda m: F.transform(F.sequence(F.lit(1), size - m + 1), lambda i: part(i, m))))
    around = (candidates.filter(size > 2).select("lang", F.explode(inner).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    kept = scored.join(around, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (_wide("longer") * 100 < _wide("a") * covered))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    total = counts.filter("phrase is null").select("lang", F.col("n"))
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
