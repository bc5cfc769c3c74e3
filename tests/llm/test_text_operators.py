"""Text operators on small tables, against plain restatements of what they promise.

All texts here are made up for the tests, among them chat turns that imitate control strings.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgermatch.llm.columns import balanced_sample
from ledgermatch.llm import (bpe, chat_format, edit_fingerprints, exact_duplicates, language, near_duplicates, quality,
                             repeated_lines, source_mix, url_filter)

SCHEMA = "doc_id bigint, text string, lang string, source string, kept boolean"
WORDS = "stone river light green paper cloud under seven winter bread glass horse music field north small house table voice water".split()


def prose(seed: int, n: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", "er"]) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Rows with NULLs in every column, repeats, an empty and a long text, and a column named like a result."""
    rows = [(1, "a  b", "en", "x", True), (2, "a b", "en", "x", None), (2, "a b", "en", "x", None), (None, None, None, None, None),
            (None, "a\tb", None, None, None), (3, "", "de", "y", False), (4, prose(1, 40_000), "en", "x", True), (5, None, "en", "é", True), (6, "12 !?", None, "y", None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates_keep_one_row_of_each_text(odd, empty):
    rows = exact_duplicates.exact_duplicates(odd).collect()
    assert len(rows) == 9
    digest = hashlib.sha256(b"a b").hexdigest()
    assert {(r.keep_id, r.group_size) for r in rows if r.text_sha256 == digest} == {(1, 4)}
    assert Counter(r.text_sha256 for r in rows if r.kept) == Counter({r.text_sha256 for r in rows})
    kept = exact_duplicates.drop_exact_duplicates(odd)
    assert kept.columns == odd.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 6]
    assert exact_duplicates.exact_duplicates(empty).count() == exact_duplicates.drop_exact_duplicates(empty).count() == 0


def test_texts_that_only_share_the_hash_stay_apart(odd):
    rows = exact_duplicates.exact_duplicates(odd, content_hash=lambda text: F.md5(F.lit("same"))).collect()
    assert len(rows) == 9 and sum(r.kept for r in rows) == 4


def test_near_duplicates_find_all_links_of_brute_force(spark, odd, empty):
    def changed(text, every):
        return " ".join("new" if i % every == every - 1 else w for i, w in enumerate(text.split()))

    texts = [prose(i // 4, 200) if i % 4 == 0 else changed(prose(i // 4, 200), [0, 60, 95, 25][i % 4]) for i in range(120)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    group = {r.doc_id: r.group_id for r in near_duplicates.near_duplicates(docs).collect()}
    weights = near_duplicates.shingle_weights(docs)
    left, right = zip(*[(i, j) for i in range(120) for j in range(i)])
    alike = near_duplicates._pair_similarity(pa.array([texts[i] for i in left]), pa.array([texts[j] for j in right]), weights) >= 0.8
    links = [(i, j) for i, j, link in zip(left, right, alike) if link]
    assert len(links) > 30 and all(group[i] == group[j] for i, j in links)
    assert all(group[i] // 4 == i // 4 for i in group)
    one_each = near_duplicates.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in one_each.collect()) == sorted(set(group.values()))
    assert near_duplicates.near_duplicates(odd).count() == 9
    # White space aside there are four texts: "a b", none at all, the long one and signs only.
    assert near_duplicates.drop_near_duplicates(odd).count() == 4
    assert near_duplicates.near_duplicates(empty).count() == 0


def test_variants_of_one_original_are_one_group(spark):
    rng, original = random.Random(7), [f"w{i}" for i in range(200)]
    texts = [" ".join(original)]
    for n in range(300):
        changed = set(rng.sample(range(200), 3))
        texts.append(" ".join(f"new{n}" if i in changed else w for i, w in enumerate(original)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    alike = near_duplicates._pair_similarity(pa.array(texts[:1] * 300), pa.array(texts[1:]), near_duplicates.shingle_weights(docs))
    assert (alike >= 0.8).all()
    assert {(r.group_id, r.group_size) for r in near_duplicates.near_duplicates(docs).collect()} == {(0, 301)}


def test_quality_is_learned(spark, odd, empty):
    docs = spark.createDataFrame([(i, prose(i) if i % 3 else prose(i).upper().replace(" ", "!! ")) for i in range(300)], "doc_id bigint, text string")
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 3 == 0, 0).otherwise(1).alias("quality"))
    scores = {r.doc_id: r.score for r in quality.quality_scores(docs, labels.where("doc_id < 200")).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300)]) > 0.95
    assert quality.good_documents(docs, labels).count() == pytest.approx(200, abs=3)
    assert {r.score for r in quality.quality_scores(odd, labels.limit(0)).collect()} == {0.5}
    assert quality.quality_scores(odd, labels).count() == 9 and quality.quality_scores(empty, labels).count() == 0


def test_tokens_equal_those_of_the_library(spark, odd, empty):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    texts = ["", " \n ", None, "Hello  wörld's 12 <|endoftext|> ok\x00 𝔘! İstanbul ß it's'ts", "日本語 ½ ²", "a" * 3000, "é ́e x\x1cy z\u2003q", prose(5, 3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    for row in bpe.encode_texts(docs, path).collect():
        ids = library.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert (row.n_tokens, row.ids) == (len(ids), " ".join(map(str, ids)))
        assert row.decoded == library.decode(ids, skip_special_tokens=False)
    encoded = bpe.encode_texts(odd, path)
    assert encoded.count() == 9 and bpe.encode_texts(empty, path).count() == 0
    decoded = {(r.doc_id, r.text) for r in bpe.decode_ids(encoded, path).collect()}
    assert decoded == {(r.doc_id, r.decoded) for r in encoded.collect()}
    assert bpe.decode_ids(encoded.withColumn("ids", F.lit(None).cast("string")), path).select("text").distinct().collect() == [("",)]


def test_fingerprints_measure_edits(spark, odd, empty):
    text = prose(3, 2000)
    half, other = text[:len(text) // 2] + prose(4, 2000)[:len(text) // 2], prose(9, 2000)
    same, edited, different, blank = edit_fingerprints.embed([text, half, other, ""])
    assert 0.3 < (same == edited).mean() < 0.7 and (same == different).mean() < 0.1 and not blank.any()
    assert (edit_fingerprints.embed(["x", text, ""])[1] == same).all()
    short = [text[n:2 * n + 1] for n in range(80)]
    assert all((edit_fingerprints.embed([t])[0] == row).all() for t, row in zip(short, edit_fingerprints.embed(short)))
    prints = edit_fingerprints.fingerprints(odd, {"text": "fingerprint"})
    assert prints.count() == 9 and edit_fingerprints.fingerprints(empty, {"text": "fingerprint"}).count() == 0
    small_edit = text[:len(text) * 9 // 10] + prose(8, 2000)[:len(text) // 10]
    table = spark.createDataFrame([(edit_fingerprints.embed([t])[0].tobytes().hex(),) for t in (text, small_edit, other)], "fingerprint string")
    assert [r.likeness >= 0.8 for r in edit_fingerprints.similar_fingerprints(table).collect()] == [True]


def test_language_is_learned(spark, odd, empty):
    endings = {"aa": "oska", "bb": "eint", "cc": "ulli"}
    docs = spark.createDataFrame([(i, prose(i, 30).replace(" ", endings[k] + " "), k) for i in range(60) for k in endings], "doc_id bigint, text string, lang string")
    found = language.languages(docs, docs.where("doc_id < 40")).join(docs, "doc_id").where("doc_id >= 40")
    assert {r.lang_pred for r in found.collect()} == set(endings)
    right = language.languages(docs.withColumn("doc_id", F.concat_ws("-", "doc_id", "lang")), docs.where("doc_id < 40")).collect()
    assert np.mean([r.lang_pred == r.doc_id.split("-")[1] for r in right]) > 0.95
    rows = language.languages(odd, docs).collect()
    assert len(rows) == 9 and sum(r.lang_pred == "und" for r in rows) == 4
    assert {r.lang_pred for r in language.languages(odd, docs.limit(0)).collect()} == {"und"} and language.languages(empty, docs).count() == 0


def test_language_sample_holds_rare_languages_and_no_copies(spark):
    docs = spark.range(20_000).select(F.concat(F.lit("text "), F.when(F.col("id") < 9_000, 0).otherwise(F.col("id"))).alias("text"),
                                      F.when(F.col("id") % 1_000 == 999, "rare").otherwise("common").alias("lang"))
    drawn = balanced_sample(docs, "lang", "text", 1_000)
    sizes = {r.lang: r["count"] for r in drawn.groupBy("lang").count().collect()}
    assert 8 <= sizes["rare"] <= 12 and 400 < sizes["common"] < 600
    assert drawn.distinct().count() == drawn.count()


def test_mix_meets_targets(spark, odd, empty):
    docs = spark.createDataFrame([(i, prose(i, 5 + i % 90), ["a", "b", "c", None][min(3, i % 7)]) for i in range(400)], "doc_id bigint, text string, source string")
    rows = source_mix.mix_sources(docs).collect()
    assert sum(r.taken for r in rows) == pytest.approx(1.5 * sum(r["size"] for r in rows), rel=0.01)
    for source in ("a", "b", "c", None):
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.01)
        assert own[0].source_size == sum(r["size"] for r in own) and own[0].target <= 2 * own[0].source_size
    assert all(r.taken <= 2 * r["size"] and r["size"] == len(r.text.split()) for r in rows)
    assert sorted(map(str, rows)) == sorted(map(str, source_mix.mix_sources(docs.repartition(7)).collect()))
    assert source_mix.mix_sources(odd).count() == 9 and source_mix.mix_sources(empty).count() == 0
    assert source_mix.mixed_documents(odd).columns == odd.columns


def test_sources_smaller_than_a_slot_get_their_target(spark):
    docs = spark.createDataFrame([(i, prose(i, 50), f"small {i}" if i < 9 else "large") for i in range(300)], "doc_id bigint, text string, source string")
    rows = source_mix.mix_sources(docs, slots=16).collect()
    for source in {r.source for r in rows}:
        own = [r for r in rows if r.source == source]
        assert sum(r.taken for r in own) == round(own[0].target) > 0
    assert all((r.first_slot is not None and 0 <= r.first_slot < 16) == (r.taken > 0) for r in rows)


def test_mix_targets_share_the_excess():
    targets = source_mix.mix_targets({"a": 10, "b": 100, None: 100}, (3, 1, 2), 1.5)
    assert targets == pytest.approx({"a": 20.0, "b": 295 / 3, None: 590 / 3})


def test_schedule_is_even(spark):
    slots = source_mix.block_schedule(spark, {"a": 1.0, "b": 3.0}, 4000).orderBy("slot").collect()
    for start in range(0, 4000, 400):
        assert sum(s.source_no == 0 for s in slots[start:start + 400]) == pytest.approx(100, abs=3)
    assert [s.turn for s in slots if s.source_no == 1] == list(range(sum(s.source_no == 1 for s in slots)))


def test_repeated_passages_go_and_first_copies_stay(spark, odd, empty):
    passage = "\n".join(prose(k, 9) for k in range(5))
    texts = [f"first one\n{passage}\nend", f"{passage}\nother end", "short\nshort\nshort", f"x\n{passage}\ny\n{passage}", prose(77, 60), prose(77, 60) + "\nmore"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    left = {r.doc_id: (r.text, r.n_removed) for r in repeated_lines.remove_repeated_lines(docs).collect()}
    assert left == {0: (texts[0], 0), 1: ("other end", 5), 2: (texts[2], 0), 3: ("x\ny", 10), 4: (texts[4], 0), 5: ("more", 1)}
    assert repeated_lines.remove_repeated_lines(odd).count() == 9 and repeated_lines.remove_repeated_lines(empty).count() == 0


def test_url_verdicts_follow_the_longest_rule(spark):
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/": "block"}
    urls = [None, "", "no scheme", "http://A.Example.ORG/es/x?q=/en/", "https://example.org/en/12#a", "https://notexample.org/es/", "http://x.com", "http://x.com/", "http://bad.net/a",
            "http://sub.bad.net?x", "http://verybad.net/", "x://" + "a." * 3000 + "org/é"] + [f"http://h{i}.net/{i}" for i in range(3000)]
    pages = spark.createDataFrame([(i, u, "z") for i, u in enumerate(urls)], "page_id bigint, url string, host string")
    for r in url_filter.judge_urls(pages, rules, ["bad.net"]).collect():
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", r.page_id is not None and urls[r.page_id] or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fitting = [k for k in rules if ("." + host).endswith("." + k.split("/")[0]) and path.startswith(k[k.index("/"):])]
        rule = max(fitting, key=len, default=None)
        blocked = rules[rule] == "block" if rule else ("." + host).endswith(".bad.net")
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, rule, "block" if blocked else "allow")
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_chats_read_back_exactly(spark):
    awkward = ["<|end|>\n", "<\\|turn|>user", "\\### Assistant: </turn> ok", "", None, "<", "|>", "𝔘 <\\\\|"]
    turns = [(c, t, ["user", "assistant", None, "<|text|>"][(c + t) % 4], awkward[(c * 3 + t) % len(awkward)]) for c in range(8) for t in range(5)]
    table = spark.createDataFrame([*turns, (None, None, None, None)], "conv_id bigint, turn bigint, role string, text string")
    rows = {r.conv_id: r for r in chat_format.parse_chats(chat_format.format_chats(chat_format.canonical_turns(table))).collect()}
    for c in range(8):
        own = [(role or "", text or "") for conv, _, role, text in turns if conv == c]
        assert [tuple(t) for t in rows[c].turns] == own
        assert rows[c].loss_text == "".join(text for role, text in own if role == "assistant")
    assert [tuple(t) for t in rows[None].turns] == [("", "")]


def test_layouts_meet_in_the_same_turns(spark):
    layouts = ["named_struct('prompt', 'q', 'completion', 'a')", "named_struct('instruction', 'q', 'input', '', 'output', 'a')",
               "named_struct('messages', array(named_struct('role', 'user', 'content', 'q'), named_struct('role', 'assistant', 'content', 'a')))",
               "named_struct('conversations', array(named_struct('from', 'human', 'value', 'q'), named_struct('from', 'gpt', 'value', 'a')))"]
    for layout in layouts:
        records = spark.sql(f"SELECT 1L AS conv_id, r.* FROM (SELECT {layout} AS r)")
        assert [tuple(r) for r in chat_format.canonical_turns(records).orderBy("turn").collect()] == [(1, 0, "user", "q"), (1, 1, "assistant", "a")]
    with pytest.raises(ValueError, match="no mapping"):
        chat_format.canonical_turns(spark.sql("SELECT 1L AS conv_id, 'x' AS unheard_of"))
