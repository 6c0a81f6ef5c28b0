"""Token ids in Parquet: list columns that can be read selectively.

``write_tokens`` stores one row per document in ascending ``doc_id`` order: its
shard and place, its token count and its ids as a ``list<int>`` column.  Ids repeat
within a page, so they are dictionary encoded (bit-packed); a page whose dictionary
overflows and the rising key columns are delta encoded.  Row groups and pages are
kept small and carry min/max indexes, so a reader that asks for a few documents, or
only for counts, skips the other pages and the id column.

Nulls: a null text is an empty text.  Documents with equal or null ``doc_id`` are all
kept, side by side (null first), ordered by text.  An empty table gives empty files.
Other columns of the input are ignored, whatever their names.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from buslag.llm.wordids import piece_encoder

PARQUET_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "compression": "zstd",
}
SLICE_CHARS = 4_000_000


def text_slices(batch: pa.RecordBatch, column: str):
    """Parts of an Arrow batch that hold a bounded amount of text (one row at least)."""
    sizes = np.diff(np.frombuffer(batch.column(column).cast(pa.large_string()).buffers()[1], np.int64,
                                  len(batch) + 1, 8 * batch.column(column).offset)) if len(batch) else []
    start, held = 0, 0
    for i, n in enumerate(sizes):
        if held and held + n > SLICE_CHARS:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += n
    if start < len(batch):
        yield batch.slice(start)


def _encoder(path: str, end_id: int | None):
    tail = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def encode(batches):
        encoder, shard, place = piece_encoder(path), TaskContext.get().partitionId(), 0
        for whole in batches:
            for batch in text_slices(whole, "text"):
                ids = [encoder.text(t or "") + tail for t in batch.column("text").to_pylist()]
                offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in ids])]).astype(np.int32)
                values = pa.array(np.frombuffer(b"".join(ids), "<u4").astype(np.int32, copy=False))
                n = len(batch)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(np.full(n, shard, np.int32)),
                     pa.array(np.arange(place, place + n)), pa.array(np.diff(offsets).astype(np.int64)),
                     pa.ListArray.from_arrays(pa.array(offsets), values)],
                    ["doc_id", "shard", "place", "n_tokens", "ids"])
                place += n
    return encode


def write_tokens(documents: DataFrame, path: str, tokenizer: str, end_id: int | None = None,
                 shards: int | None = None) -> None:
    """Encode whole texts and write them to ``path``, one file per range of ``doc_id``."""
    spark = documents.sparkSession
    shards = shards or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange(shards, "doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(_encoder(tokenizer, end_id),
                 "doc_id long, shard int, place long, n_tokens long, ids array<int>")
     .write.options(**PARQUET_OPTIONS).parquet(path))


def read_tokens(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The stored documents; with ``doc_ids``, only pages whose index may hold them are read."""
    stored = spark.read.parquet(path)
    return stored if doc_ids is None else stored.filter(F.col("doc_id").isin(doc_ids))


def with_starts(stored: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``start``, the number of ids stored before each document.

    Shard totals come from the count column alone; each shard then sums its own rows,
    so no task sees more than one shard.
    """
    totals = files.groupBy("shard").agg(F.sum("n_tokens").alias("_n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    firsts = totals.select("shard", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    inside = Window.partitionBy("shard").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return (stored.withColumn("_before", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
            .join(F.broadcast(firsts), "shard")  # one row per file
            .withColumn("start", F.col("_first") + F.col("_before")).drop("_first", "_before"))


def _checksums(batches):
    for batch in batches:
        lists = batch.column("ids")
        values = np.asarray(lists.values).astype("<u4", copy=False)
        ends = np.asarray(lists.offsets)
        crc = [zlib.crc32(values[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in ("doc_id", "shard", "place", "n_tokens")), pa.array(crc, pa.int64())],
            ["doc_id", "shard", "place", "n_tokens", "ids_crc32"])


def checksums(stored: DataFrame) -> DataFrame:
    """The stored documents with the CRC-32 of their ids as little-endian 32-bit integers."""
    return stored.mapInArrow(_checksums,
                             "doc_id long, shard int, place long, n_tokens long, ids_crc32 long")
