"""Byte-pair encoding of whole documents, sharing the work of common prefixes.

In byte-pair encoding the tokens of a word's beginning stay the same but for the last
few, and a row of tokens is the encoding of its text exactly when every two neighbours
are the encoding of their joint text.  So the encoding of every prefix follows from its
last token alone: the longest piece of vocabulary that ends there and goes with the last
token of what stands before it.  The distinct words of a batch are put in order, which
visits their trie depth first; each prefix is solved once for all words that share it.

The vocabulary is read from a tokenizer file in which words are split by white space,
letters, digits and other signs, and the last character of a word carries a suffix.
"""

from __future__ import annotations

import hashlib
import json
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgermatch.llm.text_arrays import slices

# What an encoder remembers stays in its Python worker, also while other jobs run there, so it is kept small.
CACHED_CHUNKS = 125_000
CACHED_FITS = 500_000


class WordEncoder:
    """Encodes words, given in the byte alphabet of the vocabulary, with the merges of a tokenizer."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]], suffix: str):
        self.ids, self.suffix = vocabulary, suffix
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(merges)}
        self.longest = max(map(len, vocabulary))
        # For each token, the tokens asked for after it: whether the two are the encoding of their joint text.
        self.fits: defaultdict[str, dict[str, bool]] = defaultdict(dict)

    def _merged(self, text: str) -> list[str]:
        """Plain byte-pair encoding of a short text: the first of the best-ranked pairs is merged until none is left."""
        stem = text.removesuffix(self.suffix)
        parts = list(stem)
        if len(stem) < len(text):
            parts[-1] += self.suffix
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def encode(self, words: set[str]) -> Iterator[tuple[str, list[str]]]:
        """Each distinct word with its tokens, in the order of a depth-first walk over their trie."""
        if sum(map(len, self.fits.values())) > CACHED_FITS:
            self.fits.clear()
        ids, fits, longest = self.ids, self.fits, self.longest
        # The way from the root to the present node: per prefix, its last token, where that
        # starts, and what is known of the tokens after it.  The first entry is the empty prefix.
        last, starts, after = [""], [0], [fits[""]]
        before = ""
        for word in sorted(words):
            shared = 0
            for a, b in zip(before, word[:-1]):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:], starts[shared + 1:], after[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                text = word[:end] if end < len(word) else word + self.suffix
                # Only one token fits, so the likeliest is tried first: the one before, made longer.
                start = starts[-1]
                token = text[start:]
                if token not in ids or not (after[start][token] if token in after[start] else self._fit(last[start], token)):
                    for start in range(end - longest if end > longest else 0, end):
                        token = text[start:]
                        if token in ids and (after[start][token] if token in after[start] else self._fit(last[start], token)):
                            break
                    else:
                        raise ValueError(f"the vocabulary has no token for the end of {text!r}")
                last.append(token)
                starts.append(start)
                after.append(fits[token])
            tokens, end = [], len(word)
            while end:
                tokens.append(last[end])
                end = starts[end]
            yield word, tokens[::-1]
            before = word[:-1]

    def _fit(self, left: str, right: str) -> bool:
        fit = self.fits[left][right] = self._merged(left + right) == ([left, right] if left else [right])
        return fit


class TextEncoder:
    """Splits texts into words as the tokenizer file says, and encodes and decodes them."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        self.normalize = Tokenizer.from_file(path).normalizer.normalize_str
        self.words = WordEncoder(model["vocab"], [m.split(" ") if isinstance(m, str) else m for m in model["merges"]], model["end_of_word_suffix"])
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {str(i): token for token, i in (model["vocab"] | self.special).items()}
        self.markers = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        # The vocabulary writes each byte as a printable character: its own if it has one, else one from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        self.letters = {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}
        # Ids of each chunk, a space before each: one string takes half the memory of ids with their number.
        self.known: dict[str, str] = {}
        self.older: dict[str, str] = {}

    def _learn(self, chunks: set[str]) -> None:
        """Encode the chunks not met lately.  The memory of chunks is bounded, not the chunks:
        when it is full, only those met since it was last full are kept."""
        if len(self.known) > CACHED_CHUNKS:
            self.known, self.older = {}, self.known
        self.known.update({c: self.older[c] for c in chunks & self.older.keys()} if self.older else {})
        letters, ids = self.letters, self.words.ids
        spelled = {}
        for chunk in chunks - self.known.keys():
            normal = chunk.lower() if chunk.isascii() else self.normalize(chunk)
            spelled[chunk] = [w if w.isascii() and w.isprintable() else "".join([letters[b] for b in w.encode()]) for w in self.split(normal)]
        encoded = {w: "".join([f" {ids[t]}" for t in tokens]) for w, tokens in self.words.encode(set().union(*spelled.values()))}
        for chunk, words in spelled.items():
            self.known[chunk] = "".join([encoded[w] for w in words])

    def encode(self, texts: list[str]) -> Iterator[tuple[int, str]]:
        """Number of tokens and their ids, joined by spaces, of every text."""
        split = []
        for text in texts:
            # No token spans white space, so what stands between is encoded once wherever it recurs.
            parts = self.markers.split(text) if "<|" in text else [text]
            split.append([c for i, part in enumerate(parts) for c in ([part] if i % 2 else part.replace("\n", " ").split(" "))])
        self._learn(set().union(*split) - self.special.keys())
        known = self.known
        known.update({marker: f" {i}" for marker, i in self.special.items()})
        for chunks in split:
            ids = "".join(map(known.__getitem__, chunks))
            yield ids.count(" "), ids[1:]

    def decode(self, ids: str) -> str:
        """The text that ids stand for: their tokens joined by spaces, as the vocabulary marks no word ends to restore.
        An id that the vocabulary lacks is an error."""
        return " ".join(map(self.names.__getitem__, ids.split()))


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> TextEncoder:
    """One encoder per Python worker, so that what it has learned serves all its tasks."""
    return TextEncoder(tokenizer_file)


def encode_texts(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 digests: bool = False) -> DataFrame:
    """Tokens of every text: ``doc_id``, ``n_tokens``, ``ids`` and ``decoded``.

    ``ids`` are decimal, joined by spaces; ``decoded`` is the text they stand for.  With
    ``digests``, the last two are replaced by their SHA-256, ``ids_sha256`` and
    ``decoded_sha256``, which spares moving them.  The names of special tokens in a text
    become those tokens.  A NULL or empty text has no tokens; repeated rows are encoded
    alike; other columns are ignored.  The file must be readable on every executor.
    """
    columns = ["ids_sha256", "decoded_sha256"] if digests else ["ids", "decoded"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for batch in batches:
            for part in slices(batch, "text"):
                counts, ids = zip(*encoder.encode([t or "" for t in part.column("text").to_pylist()]))
                texts = [ids, [encoder.decode(i) for i in ids]]
                if digests:
                    texts = [[hashlib.sha256(t.encode()).hexdigest() for t in column] for column in texts]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(counts, pa.int64()),
                                                  *[pa.array(t, pa.string()) for t in texts]], ["doc_id", "n_tokens", *columns])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
            .mapInArrow(encode, f"doc_id {id_type}, n_tokens bigint, {columns[0]} string, {columns[1]} string"))


def decode_ids(encoded: DataFrame, tokenizer_file: str, id_col: str = "doc_id", ids_col: str = "ids") -> DataFrame:
    """The way back from :func:`encode_texts`: ``doc_id`` and the ``text`` that its ids stand for.

    NULL or empty ids give an empty text; repeated rows are decoded alike; other columns are ignored."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for batch in batches:
            for part in slices(batch, "ids"):
                texts = [encoder.decode(i or "") for i in part.column("ids").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return (encoded.select(F.col(id_col).alias("doc_id"), F.col(ids_col).alias("ids"))
            .mapInArrow(decode, f"doc_id {encoded.schema[id_col].dataType.simpleString()}, text string"))
