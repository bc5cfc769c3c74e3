"""Whole columns of text as numpy arrays.

The functions work on the UTF-8 bytes of an Arrow column, so hashing every word or
character sequence of a batch takes a few array operations instead of a Python loop.
Batches are cut into slices of bounded size first, because the arrays take up to some
fifty times the bytes of the text; a single text longer than a slice is one slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_WHITE = np.zeros(256, bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Pieces(NamedTuple):
    """Hashes of the words (or other pieces) of several texts, in order; ``text`` is the number of the text of each,
    ``starts`` and ``ends`` are its places in the bytes of :func:`utf8`."""

    hashes: np.ndarray
    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of a batch whose texts together have about ``size`` bytes."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // size
    edges = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
    for start, end in zip(edges, edges[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, and the offsets at which its texts start and end.  NULL is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    body = np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]] if data and offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return body, offsets - offsets[0]


def mixed(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit integers."""
    x = values ^ np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    return tuple(np.concatenate([np.ones(1, np.uint64), np.multiply.accumulate(np.full(n, b, np.uint64))]) for b in (_BASE, inverse))


def _hashes(body: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each stretch ``body[start:end]``, the same wherever it stands."""
    size = max(SLICE_BYTES * 2, 1 << int(len(body)).bit_length())
    powers, inverses = _powers(size)
    sums = np.zeros(len(body) + 1, np.uint64)
    np.cumsum((body + np.uint64(1)) * powers[:len(body)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverses[starts])


def _runs(kinds: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of equal kinds, none of which crosses the edge of a text."""
    change = np.ones(len(kinds) + 1, bool)
    change[1:-1] = kinds[1:] != kinds[:-1]
    change[offsets] = True
    edges = np.flatnonzero(change)
    return edges[:-1], edges[1:]


def pieces(column: pa.Array, kinds: np.ndarray | None = None, fold: np.ndarray | None = None) -> Pieces:
    """Words of every text: runs of bytes other than white space.

    With ``kinds``, a table that gives each byte its class, words also end where the class
    changes; class 0 is white space.  ``fold`` replaces bytes before they are hashed.
    """
    body, offsets = utf8(column)
    kind = (~_WHITE).view(np.uint8)[body] if kinds is None else kinds[body]
    starts, ends = _runs(kind, offsets)
    word = kind[starts] != 0 if len(starts) else np.zeros(0, bool)
    starts, ends = starts[word], ends[word]
    return Pieces(_hashes(body if fold is None else fold[body], starts, ends),
                  np.searchsorted(offsets, starts, "right") - 1, starts, ends)
