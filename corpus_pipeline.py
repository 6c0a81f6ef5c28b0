"""Turn raw documents into training tokens in four stages.

Documents of poor quality go, one document of each group of near copies stays, smaller
languages are repeated towards their target shares, and what is left is encoded.  Each
stage takes ``(spark, docs, folder)``, where ``folder`` holds the ``labels`` table, and
works on everything the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buslag.llm import lexicon, mixing, neardup, quality
from buslag.llm.queries import language_mix, table, trusted_documents
from buslag.llm.wordids import tokenizer_file
from buslag.session import fresh_dir, shuffles_deleted


def keep_good_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose perplexity is within reach of trusted text in their language."""
    judged = quality.judge(docs, trusted_documents(docs, table(spark, folder, "labels")))
    return judged.filter("accepted").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The smallest document of each near-duplicate group, once."""
    kept = neardup.near_duplicates(docs).filter("kept").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns)


def repeat_to_targets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document at least once, those of smaller languages more often."""
    return mixing.repeat_documents(docs, language_mix(docs, table(spark, folder, "labels")))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every remaining row."""
    encoded = lexicon.encode_documents(docs, tokenizer_file("word_bpe_49k.json"))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality", keep_good_text),
    ("near copies", keep_one_of_near_copies),
    ("mixing", repeat_to_targets),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the stored ``documents``; each stage's result is written and read again."""
    docs, root = table(spark, folder, "documents"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{root}/{number}"
        result = stage(spark, docs, folder)
        with shuffles_deleted(spark):
            result.write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
