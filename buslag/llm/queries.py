"""The corpus operators applied to a folder of stored tables, one function per query.

Each function takes ``(spark, folder)``, runs its operator over the whole table with
the settings meant for production and returns a DataFrame.  Tokenizer files are read
from the folder that ``TOKENIZER_DIR`` names on every machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from buslag.llm import (collisions, covertree, htmltext, lexicon, licenses, mixing, neardup, phrases, resampling, tokencount,
                        tokenfiles)
from buslag.llm.wordids import tokenizer_file
from buslag.session import fresh_dir, shuffles_deleted


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids as Parquet and report what the files hold."""
    path = fresh_dir(spark, "tokens")
    tokenfiles.write_tokens(table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    files = tokenfiles.read_tokens(spark, path)
    return tokenfiles.with_starts(tokenfiles.checksums(files), files).select("doc_id", "start", "n_tokens", "ids_crc32")


def word_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the word lexicon, decode it again and digest both."""
    tokenizer = tokenizer_file("word_bpe_49k.json")
    return lexicon.decode_digests(lexicon.encode_documents(table(spark, folder, "documents"), tokenizer), tokenizer)


def token_counts(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Token count of every document and whether it passes a context window's limit."""
    counted = tokencount.count_tokens(table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def exact_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 5 largest inner products of every fiftieth vector, exactly, on a grid of 1/256."""
    vectors = table(spark, folder, "embeddings")
    return covertree.exact_top(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    vectors = table(spark, folder, "embeddings")
    return collisions.similar_vectors(vectors, vectors.filter(F.col("vec_id") % 20 == 0), k=20)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of near copies and the one that stays."""
    return neardup.near_duplicates(table(spark, folder, "documents"), width=3, percent=85)


def trusted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Language and text of the documents that were labelled good and not toxic.

    They are stored once, as several steps read them, and other texts are stopped before the
    shuffle that finds them.
    """
    good = labels.filter((F.col("quality") == 1) & F.coalesce(F.col("toxic") == 0, F.lit(True)))
    path = fresh_dir(documents.sparkSession, "trusted")
    texts = neardup.asked_texts(documents.select("doc_id", "lang", "text"), good.select("doc_id"))
    with shuffles_deleted(documents.sparkSession):
        texts.select("lang", "text").write.parquet(path)
    return documents.sparkSession.read.parquet(path)


LANGUAGES = ["en", "de", "fr", "es"]


def language_mix(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Rates that lift the smaller languages; documents that people labelled good show what each looks like."""
    good = labels.filter(F.col("quality") == 1).select("doc_id")
    labelled = documents.join(good, "doc_id", "left_semi").withColumn("domain", F.col("lang"))
    return mixing.mix(documents, labelled, LANGUAGES)


def source_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's share in each language domain and how often it should appear."""
    mixed = language_mix(table(spark, folder, "documents"), table(spark, folder, "labels"))
    return mixed.withColumnsRenamed({f"p{k}": f"share_{lang}" for k, lang in enumerate(LANGUAGES)})


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored web page."""
    return htmltext.extract(table(spark, folder, "pages"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words hold together most firmly."""
    return phrases.collocations(table(spark, folder, "documents"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of the documents that looks most like the benchmark's texts, drawn by importance."""
    return resampling.draw_like(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


LICENSE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names."""
    return licenses.find_licenses(table(spark, folder, "documents"), LICENSE_PHRASES)
