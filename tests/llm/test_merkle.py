"""The manifest against a plain tree over small made-up tables."""

from __future__ import annotations

from hashlib import sha256

from ledgermatch.llm import merkle


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def plain_tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Top of the tree and the siblings (left, right) of every leaf, level by level."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, place in zip(paths, places):
            run = place // 8 * 8
            path.append(("".join(nodes[run:place]), "".join(nodes[place + 1:run + 8])))
        nodes = [h(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)]
        places = [p // 8 for p in places]
    return nodes[0], paths


def test_equals_a_plain_tree(spark):
    rows = [(i, f"Text {i}" if i % 5 else None, lang, "é" if i % 3 else None, i) for i, lang in enumerate(["en"] * (merkle.BLOCK + 70) + ["de"] * 9 + [None] * 8 + [""] + ["fr"] * 65)]
    rows += [(None, "A", "en", None, None)]
    docs = spark.createDataFrame([(*r, (r[1] or "").lower() if r[0] and r[0] % 7 == 0 else r[1], 1) for r in rows],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint, seen string, place int").repartition(3)
    trees = {}
    for doc_id, text, lang, source, n in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        trees.setdefault(lang, []).append((doc_id, leaf(doc_id, source, lang, n, text)))
    names = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    tops = {name: plain_tree([node for _, node in trees[name]]) for name in names}
    root, upper = plain_tree([tops[name][0] for name in names])
    got = {r.doc_id: r for r in merkle.verify_rows(docs, {"text": "seen"}).collect()}
    assert len(got) == len(rows)
    for name, above in zip(names, upper):
        for (doc_id, node), path in zip(trees[name], tops[name][1]):
            r = got[doc_id]
            proof = h(*[side for pair in path + above for side in pair])
            assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (node, tops[name][0], root, proof)
            changed = doc_id is not None and doc_id > 0 and doc_id % 7 == 0
            assert r.verified == (not changed) and (r.folded_root == root) == r.verified


def test_single_rows_repeats_and_empty_tables(spark):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    one = merkle.verify_rows(spark.createDataFrame([(1, "a", "en", "s", 1)], schema)).first()
    assert one.leaf == one.subroot == one.root == one.folded_root and one.proof_sha256 == h("") and one.verified
    repeated = merkle.verify_rows(spark.createDataFrame([(None,) * 5] * 3, schema)).collect()
    assert len(repeated) == 3 and {r.root for r in repeated} == {h(*[leaf(*[None] * 5)] * 3)}
    assert merkle.verify_rows(spark.createDataFrame([], schema)).count() == 0
