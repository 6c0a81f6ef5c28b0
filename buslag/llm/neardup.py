"""Near-duplicate documents by banded MinHash with odd sketches.

A document is its set of word shingles.  Equal sets are collapsed first, so copies cost
one row.  Each distinct set gets MinHash samples; documents that agree on all samples of
a band share a bucket.  Further samples, the smallest hash of each of ``BINS`` bins, fold
into an odd sketch, a bitmap that keeps the parity of how often each bit was hit: the set
bits of two sketches' XOR tell how many samples differ, precisely for similar sets, so
most false candidates fall before any full set is read.  The rest are confirmed on their full shingle sets.

A bucket compares its members with one of them, chosen anew in each of a few rounds; most
of a large group of near copies joins up that way at the cost of one comparison each.
Only members that are then still in different components are compared with each other,
so no link inside a bucket is lost.  A pair with a similarity of 0.8 shares no band once
in a million; closer pairs even less often.

A document without words, or with null text, has an empty set, links with nothing and is
its own component.  Repeated rows stay separate rows of the result; a ``doc_id`` must not
stand for different texts.  An empty table gives an empty result.  Other columns
are ignored.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from buslag.llm.components import connected
from buslag.llm.tokenfiles import text_slices
from buslag.session import materialize

BANDS, ROWS = 28, 4
SAMPLES = BANDS * ROWS
BINS = 1024
SKETCH_WORDS = 32  # of 64 bits
ROUNDS = 3
FILTER_WORDS = 2**18
SMALL_BUCKET = 32
BLOCK = 2**21  # shingles that one task compares with as many others
MEMBER = 512  # shingles that a member counts as besides its own

_random = np.random.default_rng(20)
_FACTORS = (_random.integers(0, 2**31, SAMPLES, np.uint32) * 2 + 1)[:, None]
_SHIFTS = _random.integers(0, 2**32, SAMPLES, np.uint32)[:, None]
_MIX = _random.integers(0, 2**63, (3, SAMPLES), np.uint64) * 2 + 1


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word shingles; A-Z count as a-z, words end at ASCII white space."""
    words = (text or "").encode().lower().split()
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    n = len(words) - width + 1 if words else 0
    mixed = np.full(n, width, np.uint64)
    for k in range(width):
        mixed = _scramble(mixed + codes[k:k + n] * _MIX[0, k])
    return np.unique(mixed)


def signature(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket keys of the bands, and the odd sketch with the number of its samples at the end."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    samples = (short[None, :] * _FACTORS + _SHIFTS).min(axis=1).astype(np.uint64)
    keys = _scramble((_scramble(samples + _MIX[1, :SAMPLES]) * _MIX[2, :SAMPLES]).reshape(BANDS, ROWS).sum(axis=1))
    # The hashes are sorted: a bin is a residue, and its first hash is its smallest.
    smallest = hashes[np.unique(hashes % np.uint64(BINS), return_index=True)[1]]
    bits = _scramble(smallest) % np.uint64(64 * SKETCH_WORDS)
    odd = np.bincount(bits.astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    return keys.view(np.int64), np.append(np.packbits(odd.astype(np.uint8)).view(np.int64), len(smallest))


def _signatures(width: int):
    def sign(batches):
        for whole in batches:
            for batch in text_slices(whole, "text"):
                rows = []
                for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                    found = shingles(text, width)
                    keys, sketch = signature(found) if len(found) else ([], [])
                    rows.append((doc_id, len(found), hashlib.blake2b(found, digest_size=16).digest(), keys, sketch))
                columns = list(zip(*rows))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.binary()),
                     pa.array(columns[3], pa.list_(pa.int64())), pa.array(columns[4], pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "set_key", "buckets", "sketch"])
    return sign


def _sets(width: int):
    def read(batches):
        for whole in batches:
            for batch in text_slices(whole, "text"):
                found = [shingles(t, width).view(np.int64) for t in batch.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "hashes"])
    return read


def _differing_limit(samples, percent: int, sqrt, exp):
    """XOR bits up to which two sets with so many samples may be linked, with five standard deviations to spare."""
    share, size = percent / 100, 64 * SKETCH_WORDS
    full = samples / (2.0 * BINS)  # in full bins both smallest hashes differ, in sparse ones mostly one
    expected = samples * (1 - share) / (1 + share * (1 - full))
    differing = expected + 5 * sqrt(2 * expected * full) + 4
    return size / 2 * (1 - exp(-2 / size * differing))


def _sketches_agree(a: str, b: str, percent: int):
    """Whether as few samples differ as in linked sets."""
    apart = reduce(add, (F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(SKETCH_WORDS)))
    return apart <= _differing_limit(F.col(a)[SKETCH_WORDS] + F.col(b)[SKETCH_WORDS], percent, F.sqrt, F.exp)


def _linked_members(percent: int):
    """Links between a cell's two blocks, each in the first bucket that its sets share."""
    limit = _differing_limit(np.arange(2 * BINS + 1), percent, np.sqrt, np.exp)

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        ids, groups, bucket, block, low, high = (cell.column(c).to_numpy() for c in (
            "first_id", "component", "bucket", "block", "low", "high"))
        sketches, keys = (np.stack(cell.column(c).to_numpy()) for c in ("sketch", "buckets"))
        hashes = cell.column("hashes").to_numpy()
        sizes = np.array([len(h) for h in hashes])
        known, codes = np.unique(np.concatenate(hashes), return_inverse=True)
        codes, present = np.split(codes, np.cumsum(sizes)[:-1]), np.zeros(len(known), bool)
        bits, samples = sketches[:, :SKETCH_WORDS].astype(np.uint64), sketches[:, SKETCH_WORDS]
        band = np.argmax(keys[0] == bucket[0])
        others, links = np.flatnonzero(block == high[0]), []
        for i in np.flatnonzero(block == low[0]):
            near = others[groups[others] != groups[i]]
            apart = np.bitwise_count(bits[near] ^ bits[i]).sum(axis=1)
            near = near[apart <= limit[samples[near] + samples[i]]]
            near = near[~(keys[near, :band] == keys[i, :band]).any(axis=1)]
            present[codes[i]] = True
            common = np.array([np.count_nonzero(present[codes[j]]) for j in near], np.int64)
            present[codes[i]] = False
            linked = near[100 * common >= percent * (sizes[near] + sizes[i] - common)]
            links += [(ids[i], ids[j]) for j in linked]
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})
    return compare


def _compare_buckets(members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between members of a bucket that are in different components.

    Small buckets join with themselves.  Larger ones are cut into blocks by the size of
    their sets, and each two blocks are compared in one cell, so a cell's size has a bound.
    Only links leave a cell, however many sets nearly reach the similarity asked for.
    """
    small = members.filter(F.col("n") <= SMALL_BUCKET)
    one, other = (small.select("bucket", *(F.col(c).alias(f"{side}_{c}") for c in ("first_id", "component", "sketch"))) for side in "ab")
    few = (one.join(other, (one.bucket == other.bucket) & (F.col("a_first_id") < F.col("b_first_id"))
                    & (F.col("a_component") != F.col("b_component")) & _sketches_agree("a_sketch", "b_sketch", percent))
           .select(F.col("a_first_id").alias("a"), F.col("b_first_id").alias("b")))

    large = members.filter(F.col("n") > SMALL_BUCKET)
    sets = _shingle_sets(texts, large.select(F.col("first_id").alias("doc_id")), width).withColumnRenamed("doc_id", "first_id")
    blocks = F.ceil(F.col("weight") / BLOCK)
    cells = (large.withColumn("block", F.pmod(F.xxhash64("first_id"), blocks))
             .withColumn("partner", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
             .withColumns({"low": F.least("block", "partner"), "high": F.greatest("block", "partner")})
             .join(sets, "first_id")
             .select("bucket", "low", "high", "block", "first_id", "component", "sketch", "buckets", "hashes"))
    return _confirm(few, texts, width, percent).union(
        cells.groupBy("bucket", "low", "high").applyInArrow(_linked_members(percent), "a long, b long"))


def asked_texts(texts: DataFrame, asked: DataFrame) -> DataFrame:
    """Texts of the ``doc_id``s in ``asked``.

    A table of at most ``FILTER_WORDS`` words of hashed bits goes to every executor and
    stops most other texts before the shuffle; the join after it is exact.  It is no
    semi-join, as the optimizer would move that before the filter.
    """
    code = F.xxhash64("doc_id")
    word = F.pmod(F.shiftrightunsigned(code, 6), F.lit(FILTER_WORDS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(code, F.lit(64)).cast("int"))
    marked = asked.groupBy(word.alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    passed = (texts.withColumns({"_word": word, "_bit": bit}).join(F.broadcast(marked), "_word")
              .filter(F.col("_bits").bitwiseAND(F.col("_bit")) != 0).select(texts.columns))
    return passed.join(asked.distinct(), "doc_id")


def _shingle_sets(texts: DataFrame, asked: DataFrame, width: int) -> DataFrame:
    return (asked_texts(texts, asked).dropDuplicates(["doc_id"])
            .mapInArrow(_sets(width), "doc_id long, hashes array<long>"))


def _confirm(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Pairs (a, b) whose full sets have ``100 * intersection >= percent * union``."""
    pairs = materialize(pairs.distinct())
    sets = _shingle_sets(texts, pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")), width)
    common = F.size(F.array_intersect("a_set", "b_set"))
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("hashes").alias("a_set")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("hashes").alias("b_set")), "b")
            .filter(100 * common >= percent * (F.size("a_set") + F.size("b_set") - common)).select("a", "b"))


def near_duplicates(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept``: the component's smallest document is kept."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    signed = materialize(texts.mapInArrow(
        _signatures(width), "doc_id long, n_shingles long, set_key binary, buckets array<long>, sketch array<long>"))

    sets = materialize(signed.filter("n_shingles > 0").groupBy("set_key")
                       .agg(F.min("doc_id").alias("first_id"), F.any_value("buckets").alias("buckets"),
                            F.any_value("sketch").alias("sketch"), F.any_value("n_shingles").alias("size")))
    members = sets.select("first_id", "size", F.explode("buckets").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).filter("n > 1")
    members = materialize(members.join(shared, "bucket"))
    sketches = sets.select("first_id", "sketch")

    def close(pairs: DataFrame) -> DataFrame:
        return (pairs.distinct().join(sketches.select(F.col("first_id").alias("a"), F.col("sketch").alias("a_sketch")), "a")
                .join(sketches.select(F.col("first_id").alias("b"), F.col("sketch").alias("b_sketch")), "b")
                .filter(_sketches_agree("a_sketch", "b_sketch", percent)).select("a", "b"))

    links, found = None, None
    for turn in range(ROUNDS):
        labelled = members.withColumn("component", F.col("first_id")) if found is None else (
            members.join(found.withColumnRenamed("node", "first_id"), "first_id", "left")
            .withColumn("component", F.coalesce("component", "first_id")))
        lead = F.min_by(F.struct("first_id", "component"), F.xxhash64("first_id", F.lit(turn)))
        leads = labelled.groupBy("bucket").agg(lead.alias("lead"), (F.min("component") != F.max("component")).alias("split")).filter("split")
        pairs = labelled.join(leads, "bucket").filter(F.col("component") != F.col("lead.component")).select(
            F.least("first_id", "lead.first_id").alias("a"), F.greatest("first_id", "lead.first_id").alias("b"))
        new = _confirm(close(pairs), texts, width, percent)
        links = materialize(new if links is None else links.union(new))
        found = connected(links)
        members = members.filter("n > 2")  # pairs have been compared

    # What is still apart in a bucket is compared in full.
    apart = (members.join(found.withColumnRenamed("node", "first_id"), "first_id", "left")
             .withColumn("component", F.coalesce("component", "first_id")))
    split = (apart.groupBy("bucket").agg((F.min("component") != F.max("component")).alias("split"),
                                         F.sum(F.col("size") + MEMBER).alias("weight")).filter("split"))
    apart = apart.join(split, "bucket").join(sets.select("first_id", "sketch", "buckets"), "first_id")
    more = materialize(_compare_buckets(materialize(apart), texts, width, percent))
    if more.take(1):
        found = connected(links.union(more))

    # A document with several texts links what its texts link with.
    of_set = (sets.select("set_key", "first_id").join(found.withColumnRenamed("node", "first_id"), "first_id", "left")
              .select("set_key", F.coalesce("component", "first_id").alias("component")))
    labelled = signed.select("doc_id", "n_shingles", "set_key").join(of_set, "set_key", "left")
    component = F.coalesce("component", "doc_id")
    return labelled.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
