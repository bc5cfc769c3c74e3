"""Fingerprints of whole texts that show how much of them was edited.

A random walk runs over the characters of a text: at every step, a fixed random
table says for the character under the pointer whether the pointer moves on.  All texts
share the table, so after an edit the walks over two versions soon fall into step again,
and a small edit distance becomes a small number of steps that differ (Hamming distance).

The fingerprint keeps ``SLOTS`` of the steps, one byte of each.  A slot's step is drawn
evenly from the steps of the walk, in a way that texts of nearly the same length mostly
draw the same: the walk overwrites the slot at a fixed, thinning series of steps.  The
likeness of two fingerprints is the share of slots that agree.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.columns import text_or_empty
from ledgermatch.llm.text_arrays import mixed, slices

SLOTS = 64
SHINGLE = 4
# The table of moves repeats after so many steps.
PERIOD = 1 << 12
BAND = 4
# Every step is one pass over all texts at hand, so it pays to walk over many at once.
WALK_BYTES = 3 << 20
# With fewer texts left, a plain loop over each is faster than a pass over arrays.
FEW_TEXTS = 64


@lru_cache(maxsize=1)
def _moves() -> np.ndarray:
    return np.random.default_rng(3).integers(0, 2, (PERIOD, 256), np.uint8)


@lru_cache(maxsize=1)
def _move_rows() -> list[bytes]:
    return [row.tobytes() for row in _moves()]


@lru_cache(maxsize=4)
def _overwrites(steps: int) -> dict[int, np.ndarray]:
    """For the steps below ``steps``, which slots are overwritten: a slot's last
    overwriting before any step is spread evenly over the steps before it."""
    found: dict[int, list[int]] = {}
    for slot in range(SLOTS):
        rng, step = np.random.default_rng([5, slot]), 0
        while step < steps:
            found.setdefault(step, []).append(slot)
            step = int((step + 1) / (1 - rng.random()))
    return {step: np.array(slots) for step, slots in found.items()}


def _walk_on(found: np.ndarray, letters: bytes, shown: np.ndarray, at: int, end: int, step: int, steps: list[int], overwrites: dict[int, np.ndarray]) -> None:
    """Finish the walk over one text.  ``steps`` are the keys of ``overwrites`` in order and a last one that is never reached."""
    rows, coming = _move_rows(), bisect_left(steps, step)
    while at < end:
        if steps[coming] == step:
            found[overwrites[step]] = shown[at]
            coming += 1
        # A step moves on by one character at most, so the walk can't leave the text before this many.
        first = step % PERIOD
        ahead = min(steps[coming] - step, end - at, PERIOD - first)
        for row in rows[first:first + ahead]:
            at += row[letters[at]]
        step += ahead


def embed(texts: list[str]) -> np.ndarray:
    """Fingerprints of the texts as rows of ``SLOTS`` bytes; zeros for an empty text."""
    place = {text: n for n, text in enumerate(dict.fromkeys(texts))}
    return _walk_over(list(place))[[place[text] for text in texts]]


def _walk_over(texts: list[str]) -> np.ndarray:
    sizes = np.array([len(t) for t in texts], np.int64)
    order = np.argsort(-sizes, kind="stable")
    # The gap keeps the last characters of a text apart from the next text.
    gap = "\0" * SHINGLE
    points = np.frombuffer("".join([texts[i] + gap for i in order]).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = sizes[order]
    letter = (points ^ (points >> np.uint32(8))).astype(np.uint8)
    # A step shows the next few characters, since single letters would often agree by chance.
    padded = np.concatenate([points, np.zeros(SHINGLE, np.uint32)]).astype(np.uint64)
    shown = np.zeros(len(points), np.uint64)
    for n in range(SHINGLE):
        shown = shown * np.uint64(1_000_003) + padded[n:n + len(points)]
    shown = (mixed(shown) >> np.uint64(56)).astype(np.uint8)
    result = np.zeros((len(texts), SLOTS), np.uint8)
    at, end = np.cumsum(sizes + SHINGLE) - sizes - SHINGLE, np.cumsum(sizes + SHINGLE) - SHINGLE
    rows = np.flatnonzero(sizes)
    at, end = at[rows], end[rows]
    moves, step = _moves(), 0
    overwrites = _overwrites(1 << int(4 * (sizes.max(initial=0) + 64)).bit_length())
    while len(rows) >= FEW_TEXTS:
        slots = overwrites.get(step)
        if slots is not None:
            result[order[rows][:, None], slots] = shown[at][:, None]
        at = at + moves[step % PERIOD][letter[at]]
        step += 1
        walking = at < end
        if not walking.all():
            rows, at, end = rows[walking], at[walking], end[walking]
    letters, steps = letter.tobytes(), [*sorted(overwrites), 1 << 62]
    for row, start, stop in zip(order[rows], at.tolist(), end.tolist()):
        _walk_on(result[row], letters, shown, start, stop, step, steps, overwrites)
    return result


def fingerprints(docs: DataFrame, text_cols: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint, in hexadecimal, of each text column in place of the text.

    ``text_cols`` maps each text column to the name of its fingerprint.  Equal texts have
    equal fingerprints; a NULL text counts as empty, and empty texts have all zeros.
    """
    others = [c for c in docs.columns if c not in text_cols]

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, next(iter(text_cols)), WALK_BYTES):
                found = np.split(embed([t or "" for c in text_cols for t in part.column(c).to_pylist()]), len(text_cols))
                yield pa.RecordBatch.from_arrays([*[part.column(c) for c in others], *[pa.array([row.tobytes().hex() for row in f]) for f in found]],
                                                 [*others, *text_cols.values()])

    kinds = [f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in others] + [f"`{name}` string" for name in text_cols.values()]
    return docs.select(*others, *text_cols).mapInArrow(walk, ", ".join(kinds))


def likeness(one: str | Column, other: str | Column) -> Column:
    """Share of slots in which two fingerprints agree, from 0 to 1."""
    one, other = (F.col(c) if isinstance(c, str) else c for c in (one, other))
    slots = F.sequence(F.lit(1), F.lit(2 * SLOTS - 1), F.lit(2))
    return F.size(F.filter(slots, lambda i: F.substring(one, i, 2) == F.substring(other, i, 2))) / SLOTS


def similar_fingerprints(prints: DataFrame, least: float = 0.8) -> DataFrame:
    """Pairs ``(fingerprint, like, likeness)`` of different fingerprints at least ``least`` alike.

    Bands of ``BAND`` sampled slots bring candidates together.  Each band's bucket
    pairs every member with one of its members only, so a bucket of any size gives fewer
    pairs than members; pairs are verified on all slots.
    """
    distinct = prints.select("fingerprint").where("fingerprint IS NOT NULL").distinct()
    bands = F.posexplode(F.transform(F.sequence(F.lit(1), F.lit(2 * SLOTS - 1), F.lit(2 * BAND)), lambda i: F.substring("fingerprint", i, 2 * BAND)))
    keys = distinct.select("fingerprint", bands.alias("band", "key"))
    draw = F.struct(F.xxhash64("band", "fingerprint"), "fingerprint")
    firsts = keys.groupBy("band", "key").agg(F.min(draw)["fingerprint"].alias("like"))
    pairs = keys.join(firsts, ["band", "key"]).where("fingerprint <> like").select(
        F.greatest("fingerprint", "like").alias("fingerprint"), F.least("fingerprint", "like").alias("like")).distinct()
    return pairs.withColumn("likeness", likeness("fingerprint", "like")).where(F.col("likeness") >= least)
