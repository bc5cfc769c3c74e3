"""Language identification with averaged embeddings of hashed subwords.

Sequences of one to four bytes inside and around words are hashed into ``BUCKETS``.
Each bucket has an embedding; a text is the mean of its embeddings, and a linear softmax
gives the language.  Embeddings and softmax are trained together by stochastic gradient
descent on a bounded sample.  Rows kept aside set the temperature of the probabilities
and the least probability at which a prediction should be accepted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.columns import balanced_sample
from ledgermatch.llm.text_arrays import mixed, slices, utf8

BUCKETS, DIMENSIONS, LONGEST = 1 << 12, 16, 4
TRAINING_ROWS = 3_000
PRECISION = 0.99
UNKNOWN = "und"
# ASCII letters in lower case and all other bytes of letters as they are; digits and signs count as spaces.
FOLD = np.array([b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256)], np.uint64)


def subword_shares(column: pa.Array) -> np.ndarray:
    """For every text the share of each bucket among its subwords; zeros for an empty text."""
    body, offsets = utf8(column)
    body, text = FOLD[body], np.repeat(np.arange(len(column)), np.diff(offsets))
    counts = np.zeros(len(column) * BUCKETS, np.float32)
    gram = np.zeros(len(body), np.uint64)
    for n in range(1, LONGEST + 1):
        gram = gram[:len(body) - n + 1] * np.uint64(257) + body[n - 1:]
        if not len(gram):
            break
        whole = text[:len(gram)] == text[n - 1:]
        bucket = (mixed(gram[whole], seed=n) % np.uint64(BUCKETS)).astype(np.int64)
        counts += np.bincount(text[:len(gram)][whole] * BUCKETS + bucket, minlength=len(counts))
    counts = counts.reshape(len(column), BUCKETS)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


class Model:
    """Embeddings and softmax with calibrated probabilities."""

    def __init__(self, shares: np.ndarray, labels: list[str], epochs: int = 30, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.names = sorted(set(labels))
        target = np.searchsorted(self.names, labels)
        order = rng.permutation(len(shares))
        aside, used = order[:len(order) // 5], order[len(order) // 5:]
        embeddings = rng.normal(0, 0.5, (BUCKETS, DIMENSIONS)).astype(np.float32)
        softmax = np.zeros((DIMENSIONS, len(self.names)), np.float32)
        # Weigh texts so that every language counts the same in training.
        weight = len(used) / len(self.names) / np.maximum(np.bincount(target[used], minlength=len(self.names)), 1)
        for epoch in range(epochs):
            rate = 4.0 * (1 - epoch / epochs)
            for rows in np.array_split(rng.permutation(used), max(1, len(used) // 32)):
                mean = shares[rows] @ embeddings
                error = _softmax(mean @ softmax)
                error[np.arange(len(rows)), target[rows]] -= 1
                error *= (weight[target[rows]] / len(rows))[:, None]
                back = shares[rows].T @ (error @ softmax.T)
                softmax -= rate * (mean.T @ error)
                embeddings -= rate * 20 * back
        # Both layers are linear, so the score of a subword is one row of their product.
        self.weights, self.least = embeddings @ softmax, 0.0
        if len(aside):
            scores = shares[aside] @ self.weights
            loss = lambda t: -np.log(_softmax(scores / t)[np.arange(len(aside)), target[aside]] + 1e-12).mean()
            self.weights /= min(np.geomspace(0.02, 10, 60), key=loss)
            found = _softmax(shares[aside] @ self.weights)
            best, right = found.max(axis=1), found.argmax(axis=1) == target[aside]
            falling = np.argsort(-best)
            good = np.flatnonzero(np.cumsum(right[falling]) >= PRECISION * np.arange(1, len(aside) + 1))
            self.least = float(best[falling[good[-1]]]) if len(good) else 1.0

    def predict(self, shares: np.ndarray) -> tuple[list[str], np.ndarray]:
        found = _softmax(shares @ self.weights)
        return [self.names[i] for i in found.argmax(axis=1)], found.max(axis=1).astype(float)


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            shares = subword_shares(part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array([s.tobytes() for s in shares], pa.binary())], ["lang", "shares"])


def languages(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
              training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Language of every text: ``doc_id``, ``lang_pred``, ``score`` and ``accepted``.

    Learns from the texts and languages of ``labelled``, of which about ``training_rows``
    different texts are used, equally many of each language as far as it has them; rows
    without a text or language teach nothing.
    ``accepted`` tells whether the score is high enough for 99% of such predictions to be
    right.  A text that is NULL or has no letter, and every text if there is nothing to
    learn from, gets ``und`` with score 0, not accepted.  Repeated rows are judged alike.
    """
    known = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    sample = balanced_sample(known, "lang", "text", training_rows).mapInArrow(_shares, "lang string, shares binary").toArrow().sort_by([("lang", "ascending"), ("shares", "ascending")])
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    if not sample.num_rows:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    model = Model(np.stack([np.frombuffer(s.as_buffer(), np.float32) for s in sample["shares"]]), sample["lang"].to_pylist())

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                names, scores = model.predict(subword_shares(part.column("text")))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("letters"), pa.array(names), pa.array(scores)],
                                                 ["doc_id", "letters", "lang_pred", "score"])

    lettered = docs.withColumn("letters", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    found = lettered.mapInArrow(predict, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, letters boolean, lang_pred string, score double")
    return found.select("doc_id", F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"),
                        (F.col("letters") & (F.col("score") >= model.least)).alias("accepted"))
