"""Removal of passages of lines that stand earlier in the corpus.

Every line is hashed.  The fingerprints of a document are the hashes of its long lines,
and of pairs of neighbouring lines, chosen by winnowing: the least of every window of two,
which leaves at least one in any three lines.  The first place of each fingerprint, in the
order of ids and lines, is joined to all later ones; from there the match is followed in
both directions, line by line, and the later copy goes if it is long enough.

A fingerprint with very many places gives one pair for each, with its first place, never
all pairs.  The lines travel as hashes; the texts move only once, to lose their lines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.columns import WORD, row_key, text_or_empty, unused
from ledgermatch.session import materialize

LEAST_WORDS = 20


def _repeated_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lines of each document that match the earlier one, in runs with enough words."""
    for batch in batches:
        found: tuple[list, list] = ([], [])
        columns = [batch.column(c) for c in ("key", "shift", "places", "lines", "words", "earlier")]
        for key, shift, places, lines, words, earlier in zip(*columns):
            lines, words, earlier = (np.asarray(x.values) for x in (lines, words, earlier))
            shift = shift.as_py()
            # Line i is compared with line i - shift of the earlier document.
            low, high = max(0, shift), min(len(lines), len(earlier) + shift)
            equal = np.zeros(len(lines) + 2, bool)
            equal[low + 1:high + 1] = lines[low:high] == earlier[low - shift:high - shift]
            edges = np.flatnonzero(equal[1:] != equal[:-1])
            starts, ends = edges[::2], edges[1::2]
            hit = np.unique(np.searchsorted(starts, np.asarray(places.values), "right") - 1)
            total = np.concatenate([[0], np.cumsum(words)])
            for run in hit[hit >= 0]:
                if total[ends[run]] - total[starts[run]] >= LEAST_WORDS:
                    found[0].append(key.as_py())
                    found[1].append(np.arange(starts[run], ends[run], dtype=np.int32))
        yield pa.RecordBatch.from_arrays([pa.array(found[0], pa.string()), pa.array(found[1], pa.list_(pa.int32()))], ["key", "repeated"])


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``key`` and ``repeated``, the numbers (from 0) of the lines to remove, of every document that has any.

    ``key`` is :func:`columns.row_key` of the id and text.
    """
    lines = F.split(text_or_empty(text_col), "\n")
    hashed = materialize(docs.select(row_key(id_col, text_col).alias("key"), F.col(id_col).alias("doc_id"),
                                     F.transform(lines, lambda t: F.xxhash64(t)).alias("lines"),
                                     F.transform(lines, lambda t: F.regexp_count(t, F.lit(WORD))).alias("words")).dropDuplicates(["key"]))
    # A pair of lines is a fingerprint if its hash is the least of a window of two pairs.
    pair = F.zip_with("lines", F.slice("lines", 2, 1 << 30), lambda a, b: F.when(b.isNotNull(), F.xxhash64(a, b)))
    marked = hashed.withColumn("pairs", F.filter(pair, lambda p: p.isNotNull()))
    least = F.transform("pairs", lambda p, i: F.when(
        (p <= F.coalesce(F.get("pairs", i + 1), p)) | (p <= F.coalesce(F.get("pairs", i - 1), p)), p))
    long_lines = F.zip_with("lines", "words", lambda t, n: F.when(n >= LEAST_WORDS, t))
    place = F.posexplode(F.concat(long_lines, least)).alias("n", "print")
    places = (marked.select("key", "doc_id", F.size("lines").alias("size"), place).where("print IS NOT NULL")
              .select("key", "doc_id", "print", F.expr("n % size").alias("line")))
    first = places.groupBy("print").agg(F.min(F.struct("doc_id", "key", "line")).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    later = places.join(first, "print").where("NOT (key = first.key AND line = first.line)")
    matches = later.groupBy("key", F.col("first.key").alias("first_key"), (F.col("line") - F.col("first.line")).alias("shift")).agg(F.collect_set("line").alias("places"))
    sides = (matches.join(hashed.select("key", "lines", "words"), "key")
             .join(hashed.select(F.col("key").alias("first_key"), F.col("lines").alias("earlier")), "first_key")
             .select("key", "shift", "places", "lines", "words", "earlier"))
    runs = sides.mapInArrow(_repeated_runs, "key string, repeated array<int>")
    return runs.groupBy("key").agg(F.array_distinct(F.flatten(F.collect_list("repeated"))).alias("repeated"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the passages that stand earlier in the corpus, and ``n_removed``, the lines removed.

    A passage is a run of equal lines with at least ``LEAST_WORDS`` words in all; the
    first copy, by id and line, stays.  Shorter repeats stay everywhere.  A NULL text and
    an empty one stay as they are.  Documents without an id come first.  Rows that repeat
    an id and text are one document and lose the same lines.
    """
    key, repeated = unused(docs, "_key"), unused(docs, "_repeated")
    found = repeated_lines(docs, id_col, text_col).toDF(key, repeated)
    marked = docs.withColumn(key, row_key(id_col, text_col)).join(found, key, "left")

    def without_repeated(lines: Column) -> Column:
        left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), repeated)
        return F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n")

    # As an argument of the function the lines are split once for a text, not once for each line.
    kept = F.get(F.transform(F.array(F.split(F.col(text_col), "\n")), without_repeated), F.lit(0))
    return marked.select(*[F.when(F.col(repeated).isNull(), F.col(c)).otherwise(kept).alias(c) if c == text_col else F.col(c) for c in docs.columns if c != "n_removed"],
                         F.coalesce(F.size(repeated), F.lit(0)).alias("n_removed"))
