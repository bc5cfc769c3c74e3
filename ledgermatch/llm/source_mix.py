"""Mixing sources to target weights by a low-discrepancy schedule.

The documents of each source are shuffled and laid end to end, which gives every
document a place on its source's line of words; the line is cut into blocks of equal
size.  The mix is a row of slots.  Slot *i* takes the golden-ratio point
``frac(i * 0.618...)``; the points fill the unit interval evenly, so mapping them through
the cumulative targets gives every stretch of the mix nearly the target shares.  The
*k*-th slot of a source takes its *k*-th block, and starts again after the last.

The slots only order the mix.  How much of a source is taken follows from its target, to
the word, so that a source far smaller than a slot gets its share too.

A source can hold most of the corpus.  Running totals are therefore taken inside
cells of the shuffled order and offset by the totals of earlier cells, so no task sees a
whole source.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgermatch.llm.columns import WORD, text_or_empty, unused

GOLDEN_RATIO = 0.6180339887498949
# Slots of a whole mix, whatever its size.
SLOTS = 1 << 18
CELLS = 1 << 12
MAX_REPEATS = 2
MIX_COLUMNS = ["size", "source_size", "target", "taken", "first_slot"]


def word_count(text: str) -> Column:
    """Number of words, where a word is a run of characters other than ASCII white space."""
    return F.regexp_count(text_or_empty(text), F.lit(WORD)).cast("bigint")


def mix_targets(sizes: dict[str | None, int], weights: Sequence[float], share: float) -> dict[str | None, float]:
    """Words to take from each source: ``share`` times all words, divided by weight.

    Sources by code point, NULL last, take the ``weights`` in turn.  No source gives more
    than ``MAX_REPEATS`` times its size; the excess goes to the others by weight.
    """
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(ordered)}
    left, open_, targets = share * sum(sizes.values()), set(ordered), {}
    while open_:
        rate = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if rate * weight[s] > MAX_REPEATS * sizes[s]}
        for s in full or open_:
            targets[s] = float(MAX_REPEATS * sizes[s]) if full else rate * weight[s]
        left -= sum(targets[s] for s in full)
        open_ -= full or open_
    return targets


def block_schedule(spark: SparkSession, targets: dict[str | None, float], slots: int = SLOTS) -> DataFrame:
    """The mix in order: ``slot``, ``source_no`` (position of the source in ``targets``)
    and ``turn``, the rank of the slot among those of its source, from 0."""
    total, bounds, reached = sum(targets.values()), [], 0.0
    for words in targets.values():
        reached += words
        bounds.append(reached / total if total else 1.0)
    # The last bound is no edge: rounding must not push a point beyond the last source.
    edges = F.slice(F.split(F.lit(",".join(map(repr, bounds or [1.0]))), ",").cast("array<double>"), 1, max(0, len(bounds) - 1))
    point = (F.col("id") * F.lit(GOLDEN_RATIO)) % 1
    drawn = spark.range(slots if total else 0).select(
        F.col("id").alias("slot"), F.size(F.filter(edges, lambda e: e <= point)).alias("source_no"), F.expr(f"id div {CELLS}").alias("cell"))
    earlier = (drawn.groupBy("source_no", "cell").count()
               .select("source_no", "cell", (F.sum("count").over(Window.partitionBy("source_no").orderBy("cell")) - F.col("count")).alias("before")))
    rank = F.row_number().over(Window.partitionBy("source_no", "cell").orderBy("slot")) - 1
    return drawn.withColumn("turn", rank).join(earlier, ["source_no", "cell"]).select("slot", "source_no", (F.col("turn") + F.col("before")).alias("turn"))


def _take_blocks(laid: DataFrame, schedule: DataFrame, block: float, slots: int, start: str, source_no: str) -> DataFrame:
    """Words taken of each document, from its place ``start`` on the line of its source.

    A source's target is some whole passes over the line and then its beginning.  The
    schedule has a fixed number of rows, which bounds what is broadcast.  Where a source has
    no slot for a block, its documents start at the same share of the mix as of the target."""
    passes = F.floor(F.try_divide("target", "source_size"))
    beginning = F.round(F.col("target") - passes * F.col("source_size"))
    partly = F.greatest(F.least(beginning - F.col(start), F.col("size")), F.lit(0))
    taken = F.when(F.col("size") > 0, passes * F.col("size") + partly)
    starts = F.broadcast(schedule.select(F.col("source_no").alias("_no"), F.col("turn").alias("_turn"), F.col("slot").alias("first_slot")))
    even = F.least(F.floor(F.try_divide(start, "target") * slots), F.lit(slots - 1))
    return (laid.withColumn("taken", F.coalesce(taken, F.lit(0)).cast("bigint"))
            .join(starts, (F.col(source_no) == F.col("_no")) & (F.floor(F.col(start) / block) == F.col("_turn")) & (F.col("taken") > 0), "left")
            .withColumn("first_slot", F.when(F.col("taken") > 0, F.coalesce("first_slot", even))))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), share: float = 1.5,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", slots: int = SLOTS) -> DataFrame:
    """The documents with what the mix takes of each.

    Adds ``size`` (words), ``source_size``, ``target`` (words to take from the source),
    ``taken`` (words taken of the document, repeats counted) and ``first_slot`` (slot of
    the mix in which the document first starts, NULL if it is not taken); columns of
    these names in ``docs`` are replaced.

    A NULL text has no words, NULL is a source of its own, and an empty text takes
    nothing.  The shuffle depends only on ids and texts, so reruns agree; rows that repeat
    both are interchangeable.
    """
    spark = docs.sparkSession
    key, cell, start, source_no = (unused(docs, n) for n in ("_key", "_cell", "_start", "_source_no"))
    sized = docs.withColumns({"size": word_count(text_col), key: F.xxhash64(F.col(id_col), F.col(text_col))})
    sizes = {s: n for s, n in sized.groupBy(source_col).agg(F.sum("size")).collect()}
    targets = mix_targets(sizes, weights, share)
    numbers = {s: i for i, s in enumerate(targets)}
    facts = spark.createDataFrame([(numbers[s], s, sizes[s], targets[s]) for s in targets],
                                  f"`{source_no}` int, `{source_col}` string, source_size bigint, target double")
    sized = sized.drop(*MIX_COLUMNS[1:])
    matched = sized[source_col].eqNullSafe(facts[source_col])
    placed = sized.join(facts, matched).drop(facts[source_col]).withColumn(cell, F.pmod(F.col(key), F.lit(CELLS)))
    by_cell = placed.groupBy(source_no, cell).agg(F.sum("size").alias(start))
    offsets = by_cell.select(source_no, cell, (F.sum(start).over(Window.partitionBy(source_no).orderBy(cell)) - F.col(start)).alias(start))
    inside = Window.partitionBy(source_no, cell).orderBy(key).rowsBetween(Window.unboundedPreceding, 0)
    running = placed.withColumn("taken", F.sum("size").over(inside) - F.col("size"))
    laid = running.join(offsets, [source_no, cell]).withColumn(start, F.col(start) + F.col("taken")).drop("taken")
    return _take_blocks(laid, block_schedule(spark, targets, slots), sum(targets.values()) / slots, slots, start, source_no).select(
        *[c for c in docs.columns if c not in MIX_COLUMNS], *MIX_COLUMNS)


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mix as whole documents with the columns of ``docs``: each appears as often as
    :func:`mix_sources` takes its words, rounded, which is at most ``MAX_REPEATS`` times.
    """
    copies = F.when(F.col("taken") > 0, F.round(F.try_divide("taken", "size"))).otherwise(0).cast("int")
    columns = [c for c in docs.columns if c not in MIX_COLUMNS]
    repeated = mix_sources(docs, **settings).where(copies > 0).select(*columns, F.explode(F.sequence(F.lit(1), copies)))
    return repeated.select(*columns)
