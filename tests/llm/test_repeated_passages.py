"""Removal of repeated passages against a plain restatement on small made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from ledgermatch.llm import repeated_passages
from ledgermatch.llm.repeated_passages import packed, remove_repeated_passages, unpacked


def expected(rows: list[tuple]) -> dict:
    """First place of every window, in the order of ids and places."""
    seen, results = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for start in range(len(words) - 19):
            window = tuple(words[start:start + 20])
            if window in seen:
                gone.update(range(start, start + 20))
            seen.add(window)
        results[doc_id] = (" ".join(w for i, w in enumerate(words) if i not in gone), len(words), len(gone))
    return results


@pytest.mark.parametrize("characters", [1 << 23, 600])
def test_equals_the_plain_restatement(spark, monkeypatch, characters):
    monkeypatch.setattr(repeated_passages, "CHUNK_CHARACTERS", characters)
    rng = random.Random(4)
    common = [f"é{rng.randrange(60)}" for _ in range(400)]
    rows = [(None, " ".join(common[:45])), (-5, None), (0, ""), (1, " \n\t"), (2, "one  two\nthree"), (3, "again " * 70), (4, "again " * 19)]
    for doc_id in range(10, 90):
        words = []
        for _ in range(rng.randrange(1, 6)):
            start = rng.randrange(380)
            words += common[start:start + rng.randrange(5, 60)] + [f"own{rng.randrange(9999)}" for _ in range(rng.randrange(4))]
        rows.append((doc_id, rng.choice([" ", "\n", " \x0b "]).join(words)))
    rows += [(90, rows[-1][1]), (91, " ".join(common * 30))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, chunk string").repartition(5)
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in remove_repeated_passages(docs).collect()}
    assert got == expected(rows)
    assert sum(r[2] for r in got.values()) > 1000


def test_repeated_rows_and_empty_tables(spark):
    text = " ".join(f"w{i}" for i in range(30))
    docs = spark.createDataFrame([(1, text)] * 3, "doc_id bigint, text string")
    assert sorted(r.n_removed for r in remove_repeated_passages(docs).collect()) == [0, 30, 30]
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_texts_are_shuffled_once(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    docs.write.parquet(str(tmp_path / "docs"))
    plan = remove_repeated_passages(spark.read.parquet(str(tmp_path / "docs")))
    plan.collect()
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert text.count("ReusedExchange") >= 2


def test_packed_numbers_read_back():
    import numpy as np
    values = np.array([-(1 << 63), -4, -4, 0, 7, (1 << 63) - 1])
    assert (unpacked(packed(values)) == values).all() and len(unpacked(packed(values[:0]))) == 0
