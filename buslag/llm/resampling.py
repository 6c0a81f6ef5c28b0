"""Draw the documents that look most like a target text collection.

Documents and target texts are described by hashed features: runs of neighbouring words,
each in the bucket that its CRC-32 names.  A bucket's gain is the logarithm of how much more
common it is in the target than in the corpus; a document's weight is its features' mean
gain.  Adding Gumbel noise to the weights and taking the highest scores samples without
replacement in proportion to importance (Xie et al., 2023).

Each slice of text compiles its distinct words, bounded by delimiters, into an Aho-Corasick
automaton whose payloads are the word's CRC and length.  One scan emits the payloads in text
order; neighbouring payloads combine into the CRC of the joined words, so no run of words is
ever spelled out.  A slice holds one text or a bounded amount of text, and so does its
automaton.

Nulls: a null text has no words, weighs 0 and is never drawn; a null ``doc_id`` counts as
empty text in the noise.  Repeated rows count each.  Without documents the result is empty;
without target texts, rarer features gain more.  Other columns are ignored, whatever their
names.
"""

from __future__ import annotations

import zlib
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from buslag.llm.tokenfiles import text_slices
from buslag.session import materialize

_WORD = {*range(48, 58), *range(97, 123), *range(128, 256)}
_CAPITALS = range(65, 91)
# Lower-cases A-Z and blanks every other ASCII character that is no letter or digit.
WORDS_ONLY = bytes(b + 32 if b in _CAPITALS else b if b in _WORD else 32 for b in range(256))
END = b"."  # stands after each text; no word holds it


def word_payloads(texts: list[str | None]) -> np.ndarray:
    """Per word of the texts its UTF-8 length (high 32 bits) and CRC-32, and -1 after each text."""
    words = b"".join((t or "").encode().translate(WORDS_ONLY) + b" . " for t in texts).split()
    automaton = ahocorasick.Automaton()
    for word in set(words):
        automaton.add_word(f" {word.decode()} ", -1 if word == END else len(word) << 32 | zlib.crc32(word))
    automaton.make_automaton()
    return np.fromiter((payload for _, payload in automaton.iter(f" {b' '.join(words).decode()} ")), np.int64, len(words))


@lru_cache(65536)
def _shift(length: int) -> list[int]:
    """What each bit of a CRC becomes when ``length`` bytes follow."""
    zeros = b"\0" * length
    return [zlib.crc32(zeros, 1 << bit) ^ zlib.crc32(zeros) for bit in range(32)]


def joined_crcs(left: np.ndarray, right: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of texts joined in pairs, from the CRCs of both and the right one's length."""
    out = right.copy()
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        old, new = left[rows], out[rows]
        for bit, value in enumerate(_shift(length)):
            new ^= (old >> bit & 1) * value
        out[rows] = new
    return out


def features(payloads: np.ndarray, widest: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every run of 1 to ``widest`` words within a text, and the text's place."""
    text = np.cumsum(payloads < 0)
    crcs, lengths = payloads & 0xFFFFFFFF, payloads >> 32
    run, whole, found, places = crcs, payloads >= 0, [], []
    for width in range(1, widest + 1):
        if width > 1:
            blank = np.full(max(len(run) - 1, 0), zlib.crc32(b" "))
            spaced = joined_crcs(run[:-1], blank, np.ones_like(blank))
            run, whole = joined_crcs(spaced, crcs[width - 1:], lengths[width - 1:]), whole[:-1] & (payloads[width - 1:] >= 0)
        found.append(run[whole] % buckets)
        places.append(text[:len(run)][whole])
    return np.concatenate(found), np.concatenate(places)


def _count(widest: int, buckets: int):
    def count(batches):
        total = np.zeros(buckets, np.int64)
        for whole in batches:
            for batch in text_slices(whole, "text"):
                total += np.bincount(features(word_payloads(batch.column("text").to_pylist()), widest, buckets)[0], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])
    return count


def bucket_counts(texts: DataFrame, widest: int, buckets: int) -> np.ndarray:
    """Features of all texts in each bucket; the driver gets one row a bucket."""
    counted = texts.select("text").mapInArrow(_count(widest, buckets), "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    for row in counted.collect():
        total[row.bucket] = row.n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the natural logarithm of target share over corpus share, one added to each count."""
    ratio = (target + 1.0) * float(corpus.sum() + len(corpus)) / ((corpus + 1.0) * float(target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weigh(gains: np.ndarray, widest: int):
    def weigh(batches):
        for whole in batches:
            for batch in text_slices(whole, "text"):
                payloads, n = word_payloads(batch.column("text").to_pylist()), len(batch)
                found, text = features(payloads, widest, len(gains))
                n_features = np.bincount(text, minlength=n)[:n]
                total = np.bincount(text, gains[found], minlength=n)[:n].astype(np.int64)
                n_words = np.diff(np.append(-1, np.flatnonzero(payloads < 0))) - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *map(pa.array, (n_features, total // np.maximum(n_features, 1), n_words))],
                    ["doc_id", "n_features", "weight", "n_words"])
    return weigh


def draw_like(documents: DataFrame, target: DataFrame, widest: int = 1, buckets: int = 10_000, percent: int = 10,
              least_words: int = 20, seed: str = "2024") -> DataFrame:
    """Every document's weight and noisy score, and its rank if it's among those drawn.

    ``percent`` of the documents with ``least_words`` or more are drawn, highest scores
    first, ties by smaller ``doc_id``.  Ranks come from a count per score, a table whose size
    the scores' range bounds, so documents are never put in order in one task.
    """
    gains = bucket_gains(bucket_counts(documents, widest, buckets), bucket_counts(target, widest, buckets))
    weighed = documents.select("doc_id", "text").mapInArrow(
        _weigh(gains, widest), f"doc_id {dict(documents.dtypes)['doc_id']}, n_features long, weight long, n_words long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    scored = materialize(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))))

    able = F.col("n_words") >= least_words
    per_score = scored.filter(able).groupBy("score").agg(F.count("*").alias("_n"))
    quota = (per_score.agg(F.sum("_n")).first()[0] or 0) * percent // 100
    upto = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    above = per_score.select("score", (F.sum("_n").over(upto) - F.col("_n")).alias("_above"))
    place = F.row_number().over(Window.partitionBy("score", able).orderBy("doc_id"))
    rank = F.col("_above") + place
    return (scored.join(F.broadcast(above), "score", "left").withColumn("rank", rank)
            .select("doc_id", "n_features", "weight", "score", F.when(able & (F.col("rank") <= quota), F.col("rank")).alias("rank"), "n_words"))
