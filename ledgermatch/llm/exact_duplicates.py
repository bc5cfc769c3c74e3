"""Exact de-duplication by content hash, with the bytes compared.

Documents are grouped by a 128-bit hash of their text together with the text
itself, so texts that only share the hash stay apart.  The grouping combines copies
inside every input task before the shuffle: a text with millions of copies reaches
the final step as one row per task.  The way back to the documents is a join that
adaptive execution can split when one text has very many copies.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermatch.llm.columns import first_with_key, one_spaced


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """One row per document with the copy that stays.

    Texts are equal when identical after every run of white space became one space.
    Columns: ``doc_id``, ``keep_id`` (smallest id of the equal texts), ``group_size``,
    ``kept`` and ``text_sha256`` (of the normalised text).

    A NULL text counts as the empty text.  A NULL id is never the smallest unless the
    whole group lacks ids.  Of rows that repeat the kept id and text, one is kept.  An
    empty table gives an empty result; other columns are ignored.
    """
    rows = (docs.select(F.col(id_col).alias("doc_id"), one_spaced(text_col).alias("_text"))
            .withColumns({"_hash": content_hash(F.col("_text")), "text_sha256": F.sha2("_text", 256)}))
    classes = (rows.groupBy("_hash", "_text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
               .select("_hash", F.sha2("_text", 256).alias("text_sha256"), "keep_id", "group_size"))
    repeats = Window.partitionBy("doc_id", "text_sha256").orderBy("_hash")
    numbered = rows.select("doc_id", "_hash", "text_sha256", F.row_number().over(repeats).alias("_copy"))
    return (numbered.join(classes, ["_hash", "text_sha256"])
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("_copy") == 1)).alias("kept"),
                    "text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that :func:`exact_duplicates` keeps, with all their columns."""
    kept = (exact_duplicates(docs, id_col, text_col).where("kept")
            .select(F.md5(F.concat_ws(":", F.col("doc_id").cast("string"), "text_sha256"))))
    key = F.md5(F.concat_ws(":", F.col(id_col).cast("string"), F.sha2(one_spaced(text_col), 256)))
    return first_with_key(docs, key, kept)
