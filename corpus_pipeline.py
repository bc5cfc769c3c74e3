"""From raw documents to a tokenized training mix.

``run`` applies ``STAGES`` in order.  Each stage takes the table that the stage before it
left, and its result is written as Parquet and read again, so no stage repeats the work of
another.  A run that is given the folder of an earlier one goes on after the last stage finished there.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgermatch.llm import bpe, exact_duplicates, near_duplicates, quality, source_mix
from ledgermatch.llm.jobs import read
from ledgermatch.plans.storage import exists
from ledgermatch.session import output_root


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents of good quality, as learned from the table ``labels``."""
    return quality.good_documents(docs, read(spark, root, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each set of equal texts."""
    return exact_duplicates.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of nearly equal texts."""
    return near_duplicates.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or twice."""
    return source_mix.mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document of the mix."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode_texts(docs, tokenizer_file).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("good quality", keep_good),
    ("no exact copies", drop_copies),
    ("no near copies", drop_near_copies),
    ("mixed sources", mix),
    ("tokens", encode),
]


def run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Apply all stages to the table ``documents`` in ``root``; returns the table that the last one wrote.

    Each stage writes a folder in ``out``, by default a new folder.  A stage whose folder is already complete is not repeated."""
    docs = read(spark, root, "documents")
    out = out or os.path.join(output_root(spark), f"corpus-{uuid.uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = os.path.join(out, str(number))
        # A write moves its files into place only when it is finished.
        if not exists(spark, path):
            stage(spark, docs, root).write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
    return docs
