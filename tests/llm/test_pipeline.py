"""Every stage of the corpus pipeline on the smallest sample folder."""

from __future__ import annotations

import pytest

import corpus_pipeline
from conftest import data_dir


def test_stages_and_continued_runs(spark, tmp_path, monkeypatch):
    root = data_dir("sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    tables = [docs]
    result = corpus_pipeline.run(spark, root, str(tmp_path))
    tables += [spark.read.parquet(str(tmp_path / str(n))) for n in range(1, 6)]
    ids = [[r.doc_id for r in t.select("doc_id").collect()] for t in tables]
    assert all(t.columns == docs.columns for t in tables[:5]) and result.columns == ["doc_id", "n_tokens", "ids"]
    # Three filters keep each document at most once; the mix then repeats some and leaves out others.
    for before, after in zip(ids, ids[1:4]):
        assert len(set(after)) == len(after) < len(before) and set(after) < set(before)
    assert set(ids[4]) <= set(ids[3]) and max(map(ids[4].count, ids[4])) == 2
    assert sorted(ids[5]) == sorted(ids[4])

    def stopped(*_):
        pytest.fail("a finished stage was repeated")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, stopped) for name, _ in corpus_pipeline.STAGES])
    assert corpus_pipeline.run(spark, root, str(tmp_path)).count() == len(ids[5])
