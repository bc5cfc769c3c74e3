"""The text operators with production settings over a folder of tables.

Every function takes ``(spark, root)``; ``root`` holds the tables as
``<name>.parquet``: ``documents``, ``labels`` and ``pages``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermatch.llm import exact_duplicates as exact
from ledgermatch.llm import near_duplicates as near
from ledgermatch.llm import repeated_lines as repeated
from ledgermatch.llm import bpe, language, quality, repeated_passages, source_mix, url_filter

URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
# Names of spam sites, which come back under other top-level domains.  Their domains and all
# subdomains are blocked where no rule fits.
SPAM_SITES = ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")
BLOCKED_HOSTS = [f"{site}.example.{top}" for site in SPAM_SITES for top in ("com", "net", "org")]


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(root, f"{name}.parquet"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the id of the copy that stays and the digest of its text."""
    return exact.exact_duplicates(read(spark, root, "documents"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """What a mix with source weights 3, 1, 2 and 150% of all words takes of every document."""
    return (source_mix.mix_sources(read(spark, root, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken", "first_slot"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every crawled page."""
    return url_filter.judge_urls(read(spark, root, "pages"), URL_RULES, BLOCKED_HOSTS)


def _remainder(doc_id: str, divisor: int) -> Column:
    """Remainder of the CRC-32 of an id's decimal text; splits documents for learning and testing."""
    return F.crc32(F.col(doc_id).cast("string")) % divisor


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labelled ones."""
    held_out = F.coalesce(_remainder("doc_id", 3) == 1, F.lit(False))
    labels = read(spark, root, "labels").where(~held_out)
    return (quality.quality_scores(read(spark, root, "documents"), labels)
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of those that state theirs."""
    docs, held_out = read(spark, root, "documents"), F.coalesce(_remainder("doc_id", 4) == 2, F.lit(False))
    return (language.languages(docs, docs.where(~held_out))
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted"))


def encoded_texts(spark: SparkSession, root: str) -> DataFrame:
    """Token count and digests of the tokens and decoded text of every document."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode_texts(read(spark, root, "documents"), tokenizer_file, digests=True)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its group of near-duplicates."""
    return near.near_duplicates(read(spark, root, "documents")).select("doc_id", "group_id", "group_size")


def texts_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document after passages that stand earlier in the corpus were removed: lines
    removed, words left and the digest of what is left."""
    cleaned = repeated.remove_repeated_lines(read(spark, root, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_removed", source_mix.word_count("text").alias("n_words"), F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"))


def texts_without_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of every document, and the digest of what is left without passages that stand earlier in the corpus."""
    return (repeated_passages.remove_repeated_passages(read(spark, root, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")))
