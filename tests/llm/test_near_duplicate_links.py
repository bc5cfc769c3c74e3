"""No link between groups of near-duplicates is left out, also in buckets that are too large for one place."""

import itertools
import random

import pyarrow as pa

from ledgermatch.llm import near_duplicates as near


def variants(count: int) -> list[str]:
    """Made-up texts: one text with two words changed, each time others."""
    draw = random.Random(5)
    words = [f"w{n}" for n in range(120)]
    texts = []
    for number in range(count):
        changed = list(words)
        for place in draw.sample(range(120), 2):
            changed[place] = f"x{number}"
        texts.append(" ".join(changed))
    return texts


def test_groups_are_those_of_all_candidate_pairs(spark, monkeypatch):
    monkeypatch.setattr(near, "BLOCK", 12)
    monkeypatch.setattr(near, "BLOCK_BYTES", 10_000, raising=False)
    texts = variants(240)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.group_id for r in near.near_duplicates(docs).collect()}

    weights = near.shingle_weights(docs)
    equal = near.sketches(pa.array(texts), weights)
    pairs = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2)
             if (same := equal[a] == equal[b]).sum() >= near.LEAST_EQUAL and same.reshape(near.BANDS, near.ROWS).all(1).any()]
    alike = near._pair_similarity(pa.array([texts[a] for a, _ in pairs]), pa.array([texts[b] for _, b in pairs]), weights) >= near.SIMILARITY
    group = list(range(len(texts)))
    for (a, b), linked in zip(pairs, alike):
        if linked:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert 1 < len(set(group)) < len(texts)
    assert found == dict(enumerate(group))


def test_pairs_just_above_the_least_similarity_are_linked(spark):
    # Made-up texts: 600 of 100 words each, and each once more with two words changed, which leaves a similarity of 0.81.
    draw = random.Random(3)
    texts = []
    for number in range(600):
        words = [f"w{draw.randrange(10**6)}" for _ in range(100)]
        texts += [" ".join(words), " ".join(f"x{number}" if place in (30, 60) else word for place, word in enumerate(words))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.group_id for r in near.near_duplicates(docs).collect()}
    assert found == {number: number - number % 2 for number in range(len(texts))}
