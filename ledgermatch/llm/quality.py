"""Quality scores for documents: random-indexing word vectors and a small network.

Every word, and every run of digits or other signs, falls into one of ``BUCKETS``
hashed buckets.  A bucket has a fixed random index vector, and its word vector is the
sum of the index vectors of its neighbours over the whole corpus, so words used in
like places get like vectors.  A document is the mean of its word vectors
and their spread, with the share of words that repeat the one before.  A network of two layers, trained on labelled documents, turns that into a probability, which a
temperature fitted on rows kept aside makes honest.

The corpus is summed up inside each task and then by Spark; what reaches the driver is
the table of word vectors, whose size is fixed, and at most about ``TRAINING_ROWS``
document vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.columns import bounded_sample
from ledgermatch.llm.text_arrays import mixed, pieces, slices

BUCKETS, DIMENSIONS, NEIGHBOURS, HIDDEN = 1 << 12, 32, 2, 24
TRAINING_ROWS = 20_000
# Class of each byte: white space, letters (all bytes of non-ASCII characters among them), digits, other signs.
KINDS = np.array([0 if b in b"\t\n\v\f\r " else 1 if b > 127 or chr(b).isalpha() else 2 if chr(b).isdigit() else 3 for b in range(256)], np.uint8)


def _words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    found = pieces(column, KINDS)
    return (found.hashes % np.uint64(BUCKETS)).astype(np.int64), found.text


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The task's share of every word vector."""
    # An index vector has two entries, each 1 or -1, at places drawn by the bucket's number.
    draw = mixed(np.arange(BUCKETS, dtype=np.uint64), seed=1)
    entries = [((draw >> np.uint64(shift)) % np.uint64(DIMENSIONS), 1.0 - 2.0 * ((draw >> np.uint64(shift + 8)) & np.uint64(1))) for shift in (0, 16)]
    total = np.zeros(BUCKETS * DIMENSIONS)
    for batch in batches:
        for part in slices(batch, "text"):
            word, text = _words(part.column("text"))
            for gap in range(1, NEIGHBOURS + 1):
                near = text[gap:] == text[:-gap]
                left, right = word[:-gap][near], word[gap:][near]
                for place, sign in entries:
                    for one, other in ((left, right), (right, left)):
                        total += np.bincount(one * DIMENSIONS + place[other].astype(np.int64), sign[other], len(total))
    rows = total.reshape(BUCKETS, DIMENSIONS)
    used = np.flatnonzero(rows.any(axis=1))
    yield pa.RecordBatch.from_arrays([pa.array(used), *[pa.array(rows[used, d]) for d in range(DIMENSIONS)]],
                                     ["bucket", *[f"d{d}" for d in range(DIMENSIONS)]])


def word_vectors(texts: DataFrame) -> np.ndarray:
    """Vectors of unit length for all buckets, learned from the one column ``text``."""
    names = [f"d{d}" for d in range(DIMENSIONS)]
    sums = texts.mapInArrow(_context_sums, "bucket bigint, " + ", ".join(f"{n} double" for n in names))
    table = sums.groupBy("bucket").agg(*[F.sum(n).alias(n) for n in names]).toArrow()
    vectors = np.zeros((BUCKETS, DIMENSIONS), np.float32)
    if table.num_rows:
        vectors[table["bucket"].to_numpy()] = np.stack([table[n].to_numpy() for n in names], axis=1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def document_vectors(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """One row for every text: mean and spread of its word vectors and the share of words
    that repeat the one before; zeros for a text without words."""
    word, text = _words(column)
    counts = np.bincount(text * BUCKETS + word, minlength=len(column) * BUCKETS).reshape(-1, BUCKETS).astype(np.float32)
    size = np.maximum(counts.sum(axis=1, keepdims=True), 1)
    mean = counts @ vectors / size
    spread = np.sqrt(np.maximum(counts @ vectors ** 2 / size - mean ** 2, 0))
    again = text[1:][(text[1:] == text[:-1]) & (word[1:] == word[:-1])]
    return np.column_stack([mean, spread, np.bincount(again, minlength=len(column)) / size[:, 0]]).astype(np.float32)


class Network:
    """Two layers with a calibrated probability."""

    def __init__(self, x: np.ndarray, y: np.ndarray, steps: int = 1000, seed: int = 7):
        """Fit on three quarters of the rows by Adam; the others set the temperature."""
        rng = np.random.default_rng(seed)
        self.mean, self.spread = x.mean(axis=0), x.std(axis=0) + 1e-6
        x = (x - self.mean) / self.spread
        order = rng.permutation(len(x))
        aside, used = order[:len(x) // 4], order[len(x) // 4:]
        self.layers = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in self.layers]
        self.temperature = 1.0
        for step in range(1, steps + 1):
            rows = rng.choice(used, min(len(used), 1024), replace=False)
            hidden = np.tanh(x[rows] @ self.layers[0] + self.layers[1])
            error = (1 / (1 + np.exp(-(hidden @ self.layers[2] + self.layers[3]))) - y[rows]) / len(rows)
            back = np.outer(error, self.layers[2]) * (1 - hidden ** 2)
            slopes = [x[rows].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
            for p, g, (m, v) in zip(self.layers, slopes, moments):
                g = g + 1e-4 * p
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                p -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
        if len(aside):
            margins, truth = self._margin(x[aside]), np.where(y[aside] == 1, 1.0, -1.0)
            self.temperature = min(np.geomspace(0.25, 8, 41), key=lambda t: np.logaddexp(0, -truth * margins / t).mean())

    def _margin(self, x: np.ndarray) -> np.ndarray:
        return np.tanh(x @ self.layers[0] + self.layers[1]) @ self.layers[2] + self.layers[3]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self._margin((x - self.mean) / self.spread) / self.temperature))


def _scorer(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, training_rows: int) -> Callable[[pa.Array], np.ndarray]:
    """Learn from the corpus and the labels; the result gives the score of every text of a column."""
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    vectors = word_vectors(texts.select("text"))
    labels = labels.where(F.col(label_col).isin(0, 1)).groupBy("doc_id").agg(F.max(label_col).cast("double").alias("label"))
    # The sample is bounded by ``training_rows``, so it can go to every task.
    labelled = texts.join(F.broadcast(bounded_sample(labels, "doc_id", training_rows)), "doc_id").select("text", "label")

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([pa.array(list(document_vectors(part.column("text"), vectors))), part.column("label")], ["vector", "label"])

    sample = labelled.mapInArrow(pool, "vector array<float>, label double").toArrow()
    if not sample.num_rows:
        return lambda column: np.full(len(column), 0.5)
    rows = np.column_stack([np.stack(sample["vector"].to_numpy()), sample["label"].to_numpy()])
    # In a fixed order, because the same rows in another would train a slightly different network.
    rows = rows[np.lexsort(rows.T)]
    network = Network(rows[:, :-1], rows[:, -1])
    return lambda column: network.probability(document_vectors(column, vectors))


def quality_scores(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id`` and ``score``, the probability that the label of the document is 1.

    ``labels`` holds ``doc_id`` and the label, 0 or 1, of the documents to learn from; if
    there are many more than ``training_rows``, a sample by hashed id of about that size
    is used.  Labels other than 0 and 1 are ignored.  Without any label every score is 0.5.
    A NULL text counts as empty, and empty texts are scored like others.  Rows that repeat
    an id are scored one by one; other columns are ignored.
    """
    score = _scorer(docs, labels, id_col, text_col, label_col, training_rows)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(score(part.column("text")))], ["doc_id", "score"])

    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(rate, f"doc_id {docs.schema[id_col].dataType.simpleString()}, score double"))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.5, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """The documents, with all their columns, that :func:`quality_scores` gives at least ``least``."""
    score = _scorer(docs, labels, id_col, text_col, label_col, training_rows)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text_col):
                yield part.filter(pa.array(score(part.column(text_col)) >= least))

    return docs.mapInArrow(keep, docs.schema)
