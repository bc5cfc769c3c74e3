"""Removal of word passages that stand earlier in the corpus, wherever they begin and end.

A passage is repeated if a window of ``WINDOW`` words also starts earlier.  The words of every
document are cut into fixed blocks of half a window, so each window holds one whole block of its
document.  These non-overlapping blocks are the anchors.  Every rolling run of half a window, in
all documents, is a probe: if its hash is that of an anchor and stands in another place too, it is a hit.
Hits are extended to all windows around them, and of equal windows all but the earliest go, so that
neighbouring ones add up to maximal repeats.

Documents are dealt to chunks of bounded size, and hashes to buckets.  A chunk sends each hash to
its bucket once, however often it holds it, so a passage with millions of copies costs a
bucket one entry per chunk.  Buckets never pair copies with each other.  The hashes of anchors are
short, as a false hit only costs a further look; windows are compared by 64 bits.  The texts are
shuffled to their chunks once, and all three passes over them read the same shuffle files.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.columns import text_or_empty
from ledgermatch.llm.text_arrays import Pieces, mixed, pieces, slices, utf8

WINDOW = 20
BLOCK = WINDOW // 2
CHUNK_CHARACTERS = 1 << 22
# Characters of text whose hashes share a bucket.
BUCKET_CHARACTERS = 1 << 24
# Anchors are known by so many bits beside their bucket.
PRINT_BITS = 24
# Arrays of texts of this size stay in the processor's cache.
SLICE_BYTES = 1 << 18
_STEP = np.uint64(0x9E3779B97F4A7C15)
NULL_ID = -(1 << 63)


def packed(ascending: np.ndarray) -> bytes:
    """Ascending whole numbers as bytes that compress well: their differences, first all lowest bytes, then the next."""
    steps = np.diff(ascending.astype(np.int64), prepend=0).view(np.uint8)
    return steps.reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(8, -1).T).view(np.int64).ravel())


def _joined(first: np.ndarray, second: np.ndarray, apart: int) -> np.ndarray:
    """Hashes of longer runs: each of ``first`` with the one of ``second`` that starts ``apart`` places later."""
    following = np.zeros(len(first), np.uint64)
    following[:max(0, len(first) - apart)] = second[apart:]
    return mixed(first * _STEP + following)


def _holds(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Whether the upper bits of each hash are among those of ``wanted``; a few others fit by chance."""
    table = np.zeros(1 << PRINT_BITS, bool)
    table[wanted] = True
    return table[values >> np.uint64(64 - PRINT_BITS)]


class _Chunk:
    """The words of a chunk's documents, by id and text, with the hashes of all runs of half and whole windows."""

    def __init__(self, table: pa.Table):
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.parts, self.ids, before = [], table["doc_id"].to_numpy(), 0
        halves, windows, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        for batch in table.combine_chunks().to_batches():
            for part in slices(batch, "text", SLICE_BYTES):
                words = pieces(part["text"])
                runs = {1: words.hashes}
                for size in (1, 2, 4):
                    runs[2 * size] = _joined(runs[size], runs[size], size)
                halves.append(_joined(runs[8], runs[2], 8))
                windows.append(_joined(halves[-1], halves[-1], BLOCK))
                owners.append(words.text + before)
                self.parts.append((part, words))
                before += part.num_rows
        self.half, self.window, self.owner = np.concatenate(halves), np.concatenate(windows), np.concatenate(owners)

    def inside(self, size: int) -> np.ndarray:
        """Whether the run of so many words from each place lies in one document."""
        whole = np.zeros(len(self.owner), bool)
        if len(whole) >= size:
            whole[:len(whole) - size + 1] = self.owner[size - 1:] == self.owner[:len(whole) - size + 1]
        return whole

    def again(self) -> np.ndarray:
        """Places of the windows that also start earlier in the chunk."""
        places = np.flatnonzero(self.inside(WINDOW))
        ordered = np.sort(self.window[places])
        places = places[_holds(self.window[places], ordered[1:][ordered[1:] == ordered[:-1]] >> np.uint64(64 - PRINT_BITS))]
        first = np.zeros(len(places), bool)
        first[np.unique(self.window[places], return_index=True)[1]] = True
        return places[~first]


def _spread(marks: np.ndarray, size: int) -> np.ndarray:
    """Places that are marked or follow a mark within ``size`` places, the mark included."""
    total = np.concatenate([np.zeros(size, np.int64), np.cumsum(marks)])
    return total[size:] > total[:-size]


def _by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Stretches of equal numbers in sorted ``buckets``."""
    edges = np.flatnonzero(np.diff(buckets, prepend=-1, append=-1)) if len(buckets) else np.zeros(1, int)
    for start, end in zip(edges, edges[1:]):
        yield int(buckets[start]), slice(start, end)


def _rows(rows: list[tuple], **columns: pa.DataType) -> pa.Table:
    values = zip(*rows) if rows else [[]] * len(columns)
    return pa.table({name: pa.array(list(v), kind) for (name, kind), v in zip(columns.items(), values)})


def _anchored(tables: list[tuple[int, bytes]]) -> list[np.ndarray]:
    """Of the prints that chunks sent to one bucket, those of an anchor that also stand elsewhere, for each chunk."""
    sent = [unpacked(data) for _, data in tables]
    values = np.concatenate(sent)
    prints, group = np.unique(values >> 2, return_inverse=True)
    places = np.bincount(group, 1 + (values & 1), len(prints))
    hit = ((places > 1) & (np.bincount(group, values >> 1 & 1, len(prints)) > 0))[group]
    return [v[h] >> 2 for v, h in zip(sent, np.split(hit, np.cumsum([len(v) for v in sent])[:-1]))]


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document without the words that a repeated window covers.

    Columns: ``doc_id``, ``text`` (the words that stay, with single spaces), ``n_words`` (before) and ``n_removed``.

    A word is a run of characters other than ASCII white space.  A window goes if the same
    ``WINDOW`` words start earlier: in a document with a smaller id, or earlier in the same one.
    Windows are judged on the texts as given.  Ids are whole numbers; documents without one come first, and documents with
    the same id follow an order that depends on their texts only, so of fully repeated rows the first keeps
    its words.  A NULL text has no words, and texts shorter than a window stay whole.  An
    empty table gives an empty result; other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(NULL_ID)).alias("doc_id"), text_or_empty(text_col).alias("text"))
    characters = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    chunks, buckets = 1 + characters // CHUNK_CHARACTERS, np.uint64(1 + characters // BUCKET_CHARACTERS)
    dealt = texts.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)))

    def anchors(table: pa.Table) -> pa.Table:
        words = _Chunk(table)
        whole = words.inside(BLOCK)
        place = np.arange(len(whole)) - np.searchsorted(words.owner, words.owner)
        # Bucket and upper bits of each hash, as one number.
        prints = ((words.half % buckets << np.uint64(PRINT_BITS)) | (words.half >> np.uint64(64 - PRINT_BITS))).astype(np.int64)
        values, counts = np.unique(prints[whole], return_counts=True)
        anchor = np.isin(values, prints[whole & (place % BLOCK == 0)])
        # Two marks beside each print: it is an anchor, and the chunk holds it several times.
        marked = (values & (1 << PRINT_BITS) - 1) << 2 | anchor.astype(np.int64) << 1 | (counts > 1)
        chunk = table["chunk"][0].as_py()
        return _rows([(b, chunk, packed(marked[s])) for b, s in _by_bucket(values >> PRINT_BITS)], bucket=pa.int64(), chunk=pa.int64(), prints=pa.binary())

    def hits(table: pa.Table) -> pa.Table:
        sent = list(zip(table["chunk"].to_pylist(), table["prints"].to_pylist()))
        return _rows([(chunk, packed(found)) for (chunk, _), found in zip(sent, _anchored(sent)) if len(found)], chunk=pa.int64(), prints=pa.binary())

    def extended(table: pa.Table, found: pa.Table) -> pa.Table:
        if not found.num_rows:
            return _rows([], bucket=pa.int64(), chunk=pa.int64(), windows=pa.binary(), ids=pa.binary(), places=pa.binary())
        words = _Chunk(table)
        hit = words.inside(BLOCK) & _holds(words.half, np.concatenate([unpacked(p) for p in found["prints"].to_pylist()]))
        # A window starts up to half a window before the hit that it holds.
        around = _spread(hit[::-1], BLOCK + 1)[::-1]
        around &= words.inside(WINDOW)
        around[words.again()] = False
        places = np.flatnonzero(around)
        bucket = (words.window[places] % buckets).astype(np.int64)
        order = np.lexsort((places, bucket))
        places, bucket, ids = places[order], bucket[order], words.ids[words.owner[places[order]]]
        chunk = table["chunk"][0].as_py()
        return _rows([(b, chunk, words.window[places[s]].tobytes(), packed(ids[s]), packed(places[s])) for b, s in _by_bucket(bucket)],
                     bucket=pa.int64(), chunk=pa.int64(), windows=pa.binary(), ids=pa.binary(), places=pa.binary())

    def later(table: pa.Table) -> pa.Table:
        sent = [np.frombuffer(w, np.uint64) for w in table["windows"].to_pylist()]
        chunk = np.repeat(table["chunk"].to_numpy(), [len(w) for w in sent])
        window = np.concatenate(sent)
        ids, places = (np.concatenate([unpacked(x) for x in table[c].to_pylist()]) for c in ("ids", "places"))
        order = np.lexsort((places, chunk, ids, window))
        again = order[1:][window[order[1:]] == window[order[:-1]]]
        again = again[np.lexsort((places[again], chunk[again]))]
        return _rows([(c, packed(places[again][s])) for c, s in _by_bucket(chunk[again])], chunk=pa.int64(), places=pa.binary())

    def cut(table: pa.Table, repeats: pa.Table) -> pa.Table:
        words = _Chunk(table)
        repeated = np.zeros(len(words.owner), bool)
        repeated[words.again()] = True
        for found in repeats["places"].to_pylist():
            repeated[unpacked(found)] = True
        gone, results, before = _spread(repeated, WINDOW), [], 0
        for part, own in words.parts:
            results.append(_without(part, own, gone[before:before + len(own.text)]))
            before += len(own.text)
        return pa.concat_tables(results)

    prints = dealt.groupBy("chunk").applyInArrow(anchors, "bucket bigint, chunk bigint, prints binary")
    found = prints.groupBy("bucket").applyInArrow(hits, "chunk bigint, prints binary")
    windows = dealt.groupBy("chunk").cogroup(found.groupBy("chunk")).applyInArrow(extended, "bucket bigint, chunk bigint, windows binary, ids binary, places binary")
    repeats = windows.groupBy("bucket").applyInArrow(later, "chunk bigint, places binary")
    return (dealt.groupBy("chunk").cogroup(repeats.groupBy("chunk")).applyInArrow(cut, "doc_id bigint, text string, n_words bigint, n_removed bigint")
            .withColumn("doc_id", F.when(F.col("doc_id") != NULL_ID, F.col("doc_id"))))


def _without(part: pa.RecordBatch, words: Pieces, gone: np.ndarray) -> pa.Table:
    """The documents of ``part`` without those of their ``words`` that are marked in ``gone``."""
    body = utf8(part["text"])[0]
    owner, starts, ends = words.text[~gone], words.starts[~gone], words.ends[~gone]
    space = np.append(owner[1:] == owner[:-1], False)[:len(owner)]
    edges = np.zeros(len(body) + 1, np.int8)
    edges[starts] += 1
    edges[ends] -= 1
    lengths = ends - starts + space
    letter = np.ones(int(lengths.sum()), bool)
    letter[np.cumsum(lengths)[space] - 1] = False
    left = np.full(len(letter), 32, np.uint8)
    left[letter] = body[np.cumsum(edges[:-1], dtype=np.int8).view(bool)]
    rows = part.num_rows
    offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, lengths, rows))]).astype(np.int64)
    text = pa.Array.from_buffers(pa.large_string(), rows, [None, pa.py_buffer(offsets), pa.py_buffer(left)])
    return pa.table({"doc_id": part["doc_id"], "text": text.cast(pa.string()), "n_words": np.bincount(words.text, minlength=rows),
                     "n_removed": np.bincount(words.text, gone, rows).astype(np.int64)})
