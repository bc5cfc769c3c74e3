"""A Merkle manifest of a dataset: one digest for all of it, and a proof for every row.

The rows of each tree (here: of each language) are its leaves.  Every eight neighbours
become one node, level by level, until a tree has a single node; the trees' tops are the
leaves of a last tree in the same way.  A row whose content changed gives a version of the
tree of its own, which shares all untouched nodes with the original and copies only the
ancestors of the changed leaf.

Leaves are numbered inside their tree and cut into aligned blocks of four levels.  A block
is one small group, whatever the size of the tree; the tops of blocks are a table of a
four-thousandth of the rows, which is cut into blocks again.  A changed leaf first gets new
ancestors inside its block, and then along the path that leads from its block to the root.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.operators.sequence import with_rank
from ledgermatch.session import materialize

FAN = 8
LEVELS = 4
BLOCK = FAN ** LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: Sequence[str | Column]) -> Column:
    """SHA-256 of the fields, each as its length in bytes, a colon and its value, or ``-`` if NULL."""
    values = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels_of(nodes: list[str], size: int) -> list[list[str]]:
    """All levels of a block, from its nodes up to its top.  ``size`` counts the nodes of the whole tree:
    in a tree of several blocks every block has all its levels, however few nodes it holds."""
    levels = [nodes]
    while len(levels) <= LEVELS if size > BLOCK else len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest("".join(below[i:i + FAN])) for i in range(0, len(below), FAN)])
    return levels


def siblings(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    """What stands left and right of a node and of each of its ancestors, among the nodes that are hashed with it."""
    found = []
    for level in levels[:-1]:
        start = place - place % FAN
        found.append(("".join(level[start:place]), "".join(level[place + 1:start + FAN])))
        place //= FAN
    return found


def climbed(node: str, path: list[tuple[str, str]]) -> str:
    """Top of the version in which ``node`` stands at the foot of ``path``: only its ancestors are new."""
    for left, right in path:
        node = digest(left + node + right)
    return node


def _pairs(path: list[str]) -> list[tuple[str, str]]:
    return list(zip(path[::2], path[1::2]))


def _block_top(table: pa.Table) -> pa.Table:
    rows = table.sort_by("place")
    size = rows["size"][0].as_py()
    top = levels_of(rows["node"].to_pylist(), size)[-1][0]
    return pa.table({"tree": rows["tree"].slice(0, 1), "place": rows["block"].slice(0, 1), "size": pa.array([-(-size // BLOCK)], pa.int64()), "node": [top]})


def _node_paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
    rows, higher = nodes.sort_by("place"), above.to_pylist()[0]
    levels = levels_of(rows["node"].to_pylist(), rows["size"][0].as_py())
    paths = [[side for pair in siblings(levels, i) for side in pair] + higher["path"] for i in range(rows.num_rows)]
    return pa.table({"tree": rows["tree"], "place": rows["place"], "path": pa.array(paths, pa.list_(pa.string())), "top": [higher["top"]] * rows.num_rows})


def _proofs(leaves: pa.Table, above: pa.Table) -> pa.Table:
    rows, higher = leaves.sort_by("place"), above.to_pylist()[0]
    levels, upper = levels_of(rows["node"].to_pylist(), rows["size"][0].as_py()), _pairs(higher["path"])
    paths = [siblings(levels, i) + upper for i in range(rows.num_rows)]
    return pa.table({
        "id": rows["id"], "leaf": rows["node"], "subroot": [higher["subroot"]] * len(paths), "root": [higher["top"]] * len(paths),
        "proof_sha256": [digest("".join(side for pair in path for side in pair)) for path in paths],
        "folded_root": [climbed(node, path) for node, path in zip(rows["seen"].to_pylist(), paths)]})


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.expr(f"place div {BLOCK}"))


def _tops(nodes: DataFrame) -> DataFrame:
    """The top of every block of ``nodes`` (``tree``, ``place``, ``size``, ``node``), in the same columns."""
    return materialize(_in_blocks(nodes.select("tree", "place", "size", "node")).groupBy("tree", "block")
                       .applyInArrow(_block_top, "tree string, place bigint, size bigint, node string"))


def _paths(nodes: DataFrame) -> DataFrame:
    """``path`` of every node, the siblings on its way up, and ``top``, the last node of its tree."""
    if nodes.where("size > 1").isEmpty():
        return nodes.select("tree", "place", F.array().cast("array<string>").alias("path"), F.col("node").alias("top"))
    higher = _paths(_tops(nodes)).withColumnRenamed("place", "block")
    return materialize(_in_blocks(nodes).groupBy("tree", "block").cogroup(higher.groupBy("tree", "block"))
                       .applyInArrow(_node_paths, "tree string, place bigint, path array<string>, top string"))


def verify_rows(docs: DataFrame, seen: Mapping[str, str] | None = None, fields: Sequence[str] = FIELDS,
                id_col: str = "doc_id", tree_col: str = "lang") -> DataFrame:
    """One row per document with its place in the manifest and whether its present content fits.

    The manifest is built from ``fields``.  ``seen`` names, for fields that may have changed
    since, the column with the present value.  Columns: ``doc_id``, ``leaf``, ``subroot`` (top of the tree of the
    document's language), ``root`` (of all), ``proof_sha256`` (digest of the siblings on the way to the root),
    ``folded_root`` (root recomputed from the present content and those siblings) and ``verified``.

    Leaves follow the id, NULL first, then their digest; repeated rows are leaves of their
    own.  NULL is a language of its own and comes first.  NULL and empty values give different leaves.  An empty table gives
    an empty result; other columns are ignored.
    """
    present = [(seen or {}).get(f, f) for f in fields]
    # A prefix keeps NULL apart from every value, also from the empty one, and before them all.
    tree = F.coalesce(F.concat(F.lit("="), F.col(tree_col).cast("string")), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), tree.alias("tree"), leaf_digest(fields).alias("node"), leaf_digest(present).alias("seen"))
    ranked = with_rank(rows, ["tree"], [F.col("id").asc_nulls_first(), F.col("node")], "place", "size").withColumn("place", F.col("place") - 1)
    low = _paths(_tops(ranked)).toDF("tree", "block", "low_path", "subroot")
    trees = low.where("block = 0").select(F.lit("").alias("all"), F.col("tree").alias("name"), F.col("subroot").alias("node"))
    ordered = materialize(with_rank(trees, ["all"], [F.col("name")], "place", "size").select("name", F.col("all").alias("tree"), F.expr("place - 1").alias("place"), "size", "node"))
    high = ordered.select("name", "place").join(_paths(ordered.drop("name")), "place").select(F.col("name").alias("tree"), "path", "top")
    above = low.join(high, "tree").select("tree", "block", "subroot", F.concat("low_path", "path").alias("path"), "top")
    id_type = rows.schema["id"].dataType.simpleString()
    proofs = _in_blocks(ranked).groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(
        _proofs, f"id {id_type}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return proofs.withColumnRenamed("id", "doc_id").withColumn("verified", F.col("folded_root") == F.col("root"))
