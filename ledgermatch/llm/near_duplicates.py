"""Near-duplicate documents by weighted MinHash, checked on the texts.

A text is the weighted set of its runs of five words.  A run counts as often as it
occurs, times a damped inverse document frequency from 1 (in every text) to ``1 + RARITY``, so
shared boilerplate counts less than what sets a text apart.  Improved consistent weighted
sampling draws from each set, such that two texts draw the same with a probability equal
to their weighted Jaccard similarity.  The draws are cut into bands; texts that agree in
a band are candidates, and each candidate pair is verified by its true similarity.

Copies are reduced to one text first.  The draws of a text, two bytes each, are kept as its sketch, and texts
are compared by sketch before any text is moved.  In a bucket every text first meets the most
central one, which shares buckets with the most texts: variants that resemble one original but not each
other meet that original.  Pairs with enough equal draws are verified on the texts, and links
join into groups, whatever their size, by connected components.  In the following rounds only
buckets that still hold several groups are looked at; there a text meets its nearest ones of other groups.
Large buckets are dealt to blocks, in another way in every round.  When a round finds few links, a last pass compares
all texts that share a bucket, look near by sketch and are still in different groups, so no link between groups is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.columns import first_with_key, row_key, text_or_empty
from ledgermatch.llm.text_arrays import SLICE_BYTES, mixed, pieces, slices
from ledgermatch.operators.graph import connected_components
from ledgermatch.session import materialize

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 12, 3
# Extra weight of a word run that hardly any other text has.
RARITY = 0.25
FREQUENCY_BUCKETS = 1 << 16
DRAWS = BANDS * ROWS
# Texts with fewer equal draws are no candidates: at a similarity of 0.8, one pair in 4,500 has so few, about as many as share no band.
LEAST_EQUAL = 20
# Nearest texts of other groups that a text meets in a bucket and round.
NEAREST = 8
# Texts of a bucket that are compared with each other in one place.
BLOCK = 1 << 12
# Bytes of text of a bucket that are compared in one place.
BLOCK_BYTES = 1 << 22
# Rounds go on while at least one compared pair in so many is a link.
PAIRS_A_LINK = 10
# ASCII capitals count as small letters.
FOLD = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def _shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of five words of each text: number of the text, hash and count, sorted.
    A text of fewer words is one run."""
    words = pieces(column, fold=FOLD)
    size = np.bincount(words.text, minlength=len(column))
    first = np.repeat(np.cumsum(size) - size, size)
    place = np.arange(len(words.text)) - first
    starts = np.flatnonzero((place == 0) | (place + WORDS <= size[words.text]))
    text, total = words.text[starts], np.zeros(len(starts), np.uint64)
    padded = np.concatenate([words.hashes, np.zeros(WORDS, np.uint64)])
    for n in range(WORDS):
        inside = place[starts] + n < size[text]
        total = mixed(total + np.where(inside, padded[starts + n], np.uint64(0)), seed=n)
    order = np.lexsort((total, text))
    text, total = text[order], total[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (total[1:] != total[:-1])
    edges = np.flatnonzero(new)
    return text[edges], total[edges], np.diff(np.append(edges, len(text)))


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(FREQUENCY_BUCKETS, np.int64)
    for batch in batches:
        for part in slices(batch, "text"):
            total += np.bincount((_shingles(part.column("text"))[1] % np.uint64(FREQUENCY_BUCKETS)).astype(np.int64), minlength=FREQUENCY_BUCKETS)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "texts"])


def shingle_weights(docs: DataFrame) -> np.ndarray:
    """Weight of each hashed bucket of word runs: 1 if they are in every text, up to ``1 + RARITY`` if in almost none."""
    total = docs.count()
    table = docs.select("text").mapInArrow(_frequencies, "bucket bigint, texts bigint").groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    texts = np.zeros(FREQUENCY_BUCKETS)
    if table.num_rows:
        texts[table["bucket"].to_numpy()] = table["texts"].to_numpy()
    return (1 + RARITY * np.log((1 + total) / (1 + np.minimum(texts, total))) / np.log(2 + total)).astype(np.float32)


def _weighted(column: pa.Array, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    text, run, count = _shingles(column)
    return text, run, count.astype(np.float32) * weights[(run % np.uint64(FREQUENCY_BUCKETS)).astype(np.int64)]


def _quantiles() -> np.ndarray:
    """65536 evenly spread quantiles of the gamma distribution with shape 2 and scale 1."""
    x = np.linspace(0, 40, 1 << 18)
    return np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), 1 - (1 + x) * np.exp(-x), x).astype(np.float32)


def sketches(column: pa.Array, weights: np.ndarray) -> np.ndarray:
    """The draws of every text, one row per text; texts without words have zeros."""
    text, run, weight = _weighted(column, weights)
    draws = np.zeros((len(column), DRAWS), np.uint16)
    if not len(text):
        return draws
    gamma = _quantiles()
    log_gamma, log_weight = np.log(gamma), np.log(weight)
    edges = np.flatnonzero(np.diff(text, prepend=-1))
    low = np.uint64(0xFFFF)
    for number in range(DRAWS):
        # Each run has its own r and c from the gamma distribution and b from the unit interval.
        bits = mixed(run, seed=1 + number)
        r, log_c = gamma[bits & low], log_gamma[(bits >> np.uint64(16)) & low]
        b = ((bits >> np.uint64(32)) & np.uint64(0xFFFFFF)).astype(np.float32) / np.float32(1 << 24)
        # The least of these values is drawn; it stands for the run and its quantised weight.
        values = log_c - r * (np.floor(log_weight / r + b) - b + 1)
        draws[text[edges], number] = mixed(np.minimum.reduceat(values, edges).view(np.uint32).astype(np.uint64)) & low
    return draws


def _pair_similarity(left: pa.Array, right: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Weighted Jaccard similarity of the texts of each row."""
    both = [_weighted(side, weights) for side in (left, right)]
    text, run, weight = (np.concatenate(x) for x in zip(*both))
    order = np.lexsort((run, text))
    text, run, weight = text[order], run[order], weight[order]
    same = (text[1:] == text[:-1]) & (run[1:] == run[:-1])
    shared = np.bincount(text[1:][same], np.minimum(weight[1:], weight[:-1])[same], len(left))
    total = np.bincount(text, weight, len(left)) - shared
    return np.where(total > 0, shared / np.maximum(total, 1e-9), 1.0)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, DRAWS)


def _close_to_centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        close = (_matrix(batch["draws"]) == _matrix(batch["centre_draws"])).sum(1) >= LEAST_EQUAL
        yield batch.select(["text", "centre"]).filter(pa.array(close))


def _nearest_of_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of near texts from different groups.  The rows of a block arrive together, but batches may end inside one."""
    def compared(rows: pa.Table) -> pa.RecordBatch:
        draws, groups, blocks = _matrix(rows["draws"]), np.unique(rows["group"].to_pylist(), return_inverse=True)[1], rows["block"].to_numpy()
        edges = np.append(np.flatnonzero(np.diff(blocks, prepend=blocks[0] - 1)), len(blocks))
        found: tuple[list, list] = ([], [])
        for start, end in zip(edges, edges[1:]):
            own, block = groups[start:end], draws[start:end]
            names, sizes = np.unique(own, return_counts=True)
            # Links to the largest group are found from the other side.
            for row in np.flatnonzero(own != names[sizes.argmax()]):
                equal = np.where(own != own[row], (block == block[row]).sum(1), 0)
                for other in np.argsort(-equal, kind="stable")[:NEAREST]:
                    if equal[other] >= LEAST_EQUAL:
                        found[0].append(start + row)
                        found[1].append(start + other)
        return pa.RecordBatch.from_arrays([rows["text"].take(pa.array(side, pa.int64())).combine_chunks() for side in found], ["text", "other"])

    for rows in _whole_blocks(batches):
        yield compared(rows)


def _whole_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of one or more whole blocks."""
    waiting = None
    for batch in batches:
        rows = pa.Table.from_batches([batch])
        rows = rows if waiting is None else pa.concat_tables([waiting, rows])
        last = int(np.searchsorted(rows["block"].to_numpy(), rows["block"][-1].as_py())) if rows.num_rows else 0
        if last:
            yield rows.slice(0, last)
        waiting = rows.slice(last)
    if waiting is not None and waiting.num_rows:
        yield waiting


def _each_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    for rows in _whole_blocks(batches):
        blocks = rows["block"].to_numpy()
        edges = np.append(np.flatnonzero(np.diff(blocks, prepend=blocks[0] - 1)), len(blocks))
        for start, end in zip(edges, edges[1:]):
            yield rows.slice(start, end - start)


def _near_others(draws: np.ndarray, groups: np.ndarray, row: int, band: int) -> np.ndarray:
    """Texts of other groups near to that of ``row`` by sketch.  Texts that share several buckets meet in the first one only."""
    others = np.flatnonzero(groups != groups[row])
    equal = draws[others] == draws[row]
    others, equal = others[near := equal.sum(1) >= LEAST_EQUAL], equal[near]
    return others[equal.reshape(-1, BANDS, ROWS).all(2).argmax(1) == band]


def _with_near_others(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of texts that have near ones in other groups of their block."""
    for rows in _each_block(batches):
        draws, groups = _matrix(rows["draws"]), np.unique(rows["group"].to_pylist(), return_inverse=True)[1]
        near, band = np.zeros(len(draws), bool), rows["band"][0].as_py()
        for row in np.flatnonzero(rows["asks"].to_numpy()):
            others = _near_others(draws, groups, row, band)
            near[others] = True
            near[row] |= len(others) > 0
        yield from rows.select(["key", "text"]).filter(pa.array(near)).to_batches()


def _links_of_groups(rows: pa.Table, weights: np.ndarray, similarity: float) -> Iterator[tuple[int, int]]:
    """Links between the groups of a block, by the true similarity of all near texts.  Groups that a link joins are one from then on."""
    draws, groups = _matrix(rows["draws"]), np.unique(rows["group"].to_pylist(), return_inverse=True)[1]
    text, run, weight = _weighted(rows["content"].combine_chunks(), weights)
    runs, run = np.unique(run, return_inverse=True)
    size = np.bincount(text, minlength=len(draws))
    start, total = np.cumsum(size) - size, np.bincount(text, weight, len(draws))
    own = np.zeros(len(runs))
    for row in np.flatnonzero(rows["asks"].to_numpy()):
        others = _near_others(draws, groups, row, rows["band"][0].as_py())
        if not len(others):
            continue
        mine = slice(start[row], start[row] + size[row])
        own[run[mine]] = weight[mine]
        pair = np.repeat(np.arange(len(others)), size[others])
        place = np.arange(len(pair)) + np.repeat(start[others] - np.cumsum(size[others]) + size[others], size[others])
        shared = np.bincount(pair, np.minimum(weight[place], own[run[place]]), len(others))
        own[run[mine]] = 0
        union = total[others] + total[row] - shared
        for other in others[(shared >= similarity * union)]:
            if groups[other] != groups[row]:
                groups[groups == groups[other]] = groups[row]
                yield row, other


def _ordered_pairs(pairs: DataFrame) -> DataFrame:
    """Distinct pairs ``(a, b)``, the smaller text first."""
    one, other = pairs.columns
    return pairs.where(F.col(one) != F.col(other)).select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()


def _central_pairs(members: DataFrame) -> DataFrame:
    """Texts with the most central text of each of their buckets, from rows ``(key, text, crowd, draws)``."""
    centres = members.groupBy("key").agg(F.max(F.struct("crowd", "text", "draws")).alias("c")).select("key", F.col("c.text").alias("centre"), F.col("c.draws").alias("centre_draws"))
    return _ordered_pairs(members.join(centres, "key").where("text <> centre").mapInArrow(_close_to_centre, "text string, centre string"))


def _unsettled(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Rows of the buckets that hold texts of several groups, with the group of each text; ``changed`` tells whether
    any text of the bucket has another group than in ``members``."""
    grouped = (members.select("key", "text", "size", "draws", F.col("group").alias("before"))
               .join(groups.withColumnRenamed("node", "text"), "text", "left").withColumn("group", F.coalesce("component", "text")))
    several = (grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high"), F.max(~F.col("before").eqNullSafe(F.col("group"))).alias("changed"))
               .where("low < high").select("key", "changed"))
    return materialize(grouped.drop("before", "component").join(several, "key"))


def _near_pairs(members: DataFrame, number: int) -> DataFrame:
    """Near texts of different groups that share a bucket.  A bucket of one block whose groups are as before would give the same pairs again."""
    part = F.expr(f"pmod(xxhash64(text, {number}), 1 + size div {BLOCK})")
    dealt = members.where(f"changed or size >= {BLOCK}").select(F.xxhash64("key", part).alias("block"), "text", "group", "draws")
    # Of equally near texts the first ones are met, so the order decides; with it, reruns find the same groups.
    return _ordered_pairs(dealt.repartition("block").sortWithinPartitions("block", "text").mapInArrow(_nearest_of_others, "text string, other string"))


def _dealt(rows: DataFrame, size: str, limit: int) -> DataFrame:
    """Rows with a ``block``, such that every text that asks meets every text of its bucket in some block.

    The askers and all texts of a bucket are each dealt to parts of about ``limit`` in the sum of ``size``; a block is a part of both."""
    parts = rows.groupBy("key").agg(F.expr(f"1 + coalesce(sum(if(asks, {size}, 0)), 0) div {limit} AS down"), F.expr(f"1 + sum({size}) div {limit} AS across"))
    placed = rows.join(parts, "key").withColumns({"row": F.expr("pmod(xxhash64(text, 1), down)"), "column": F.expr("pmod(xxhash64(text, 2), across)")})
    asked = "transform(sequence(0L, down - 1), r -> struct(r AS row, column AS column, asks AND r = row AS asks))"
    asking = "transform(sequence(0L, across - 1), c -> struct(row AS row, c AS column, asks AS asks))"
    return (placed.withColumn("cell", F.explode(F.expr(f"if(asks, array_union({asked}, {asking}), {asked})")))
            .select(*[c for c in rows.columns if c != "asks"], "cell.asks", F.xxhash64("key", "cell.row", "cell.column").alias("block")))


def _remaining_links(members: DataFrame, pool: DataFrame, weights: np.ndarray, similarity: float) -> DataFrame:
    """Links ``(a, b)`` that join all groups with linked texts in a common bucket.

    Sketches tell which texts have near ones in other groups; only these are read, once for each block and not for each pair."""
    # Texts of a bucket's largest group are found by the others.
    largest = members.groupBy("key", "group").count().groupBy("key").agg(F.max(F.struct("count", "group")).alias("most"))
    rows = members.join(largest, "key").select("key", "text", "group", "draws", (F.col("group") != F.col("most.group")).alias("asks"),
                                               (F.array_position(_band_keys(), F.col("key")) - 1).alias("band"))
    near = _dealt(rows, "1", BLOCK).repartition("block").sortWithinPartitions("block").mapInArrow(_with_near_others, "key bigint, text string").distinct()
    texts = pool.select(F.col("node").alias("text"), F.col("text").alias("content"))
    sized = materialize(rows.join(near, ["key", "text"]).join(texts.select("text", F.octet_length("content").alias("bytes")), "text"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _each_block(batches):
            found = np.array(list(_links_of_groups(block, weights, similarity)), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([block["text"].take(pa.array(side)).combine_chunks() for side in found.T], ["a", "b"])

    dealt = _dealt(sized, "bytes", BLOCK_BYTES).drop("key", "bytes").join(texts, "text")
    return materialize(dealt.repartition("block").sortWithinPartitions("block", "text").mapInArrow(link, "a string, b string"))


def _band_keys() -> Column:
    """The buckets of a text, one for each band of its ``draws``."""
    return F.array(*[F.xxhash64(F.substring("draws", 1 + 2 * ROWS * band, 2 * ROWS), F.lit(band)) for band in range(BANDS)])


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per document with its group of near-duplicates.

    Columns: ``doc_id``, ``group_id`` (smallest id of the group), ``group_size``,
    ``text_md5`` and ``group_md5`` (smallest ``text_md5`` of the group).  Two texts are linked if their weighted Jaccard similarity is at least
    ``similarity``; groups are everything that links connect.

    A NULL text counts as empty; texts without words form one group.  NULL ids are never
    the smallest unless a whole group lacks ids.  Repeated rows share a group; an empty
    table gives an empty result; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), text_or_empty(text_col).alias("text"))
    weights = shingle_weights(docs)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                draws = [row.tobytes() for row in sketches(part.column("text"), weights)]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("text_md5"), pa.array(draws, pa.binary())], ["doc_id", "text_md5", "draws"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    drawn = materialize(docs.withColumn("text_md5", F.md5("text")).mapInArrow(sample, f"doc_id {id_type}, text_md5 string, draws binary"))
    # Node of the link graph: a distinct text.
    texts = drawn.groupBy(F.col("text_md5").alias("text")).agg(F.first("draws").alias("draws"))
    keys = texts.select("text", F.explode(_band_keys()).alias("key"))
    shared = materialize(keys.join(keys.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "key"))
    crowds = shared.groupBy("text").agg(F.sum("size").alias("crowd")).join(texts, "text")
    members = materialize(shared.join(crowds, "text").withColumn("group", F.lit(None).cast("string")))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "left", SLICE_BYTES // 4):
                alike = _pair_similarity(part.column("left"), part.column("right"), weights) >= similarity
                yield part.select(["a", "b"]).filter(pa.array(alike))

    def linked(pairs: DataFrame) -> DataFrame:
        sides = (pairs.join(pool.select(F.col("node").alias("a"), F.col("text").alias("left")), "a")
                 .join(pool.select(F.col("node").alias("b"), F.col("text").alias("right")), "b"))
        return materialize(sides.select("a", "b", "left", "right").mapInArrow(verify, "a string, b string"))

    pairs = materialize(_central_pairs(members))
    # Only texts that share a bucket are ever read again.
    pool = materialize(docs.withColumn("node", F.md5("text")).join(shared.select(F.col("text").alias("node")).distinct(), "node", "left_semi")
                       .groupBy("node").agg(F.first("text").alias("text")))
    groups, compared, number = pairs.limit(0).toDF("node", "component"), pairs, 1
    while True:
        links = linked(pairs)
        # Earlier groups enter as links to their smallest text.
        groups = materialize(connected_components(links.union(groups), "a", "b"))
        # Groups only grow, so a bucket that holds a single one is never looked at again.
        members = _unsettled(members, groups)
        if number > 1 and links.count() * PAIRS_A_LINK <= pairs.count():
            break
        pairs = materialize(_near_pairs(members, number).join(compared, ["a", "b"], "left_anti"))
        compared, number = compared.union(pairs), number + 1
    links = _remaining_links(members, pool, weights, similarity)
    if not links.isEmpty():
        groups = materialize(connected_components(links.union(groups), "a", "b"))
    groups = groups.withColumnRenamed("node", "text_md5")
    grouped = materialize(drawn.drop("keys").join(groups, "text_md5", "left").withColumn("component", F.coalesce("component", "text_md5")))
    sizes = grouped.groupBy("component").agg(F.min("doc_id").alias("group_id"), F.count("*").alias("group_size"))
    return grouped.join(sizes, "component").select("doc_id", "group_id", "group_size", "text_md5", F.col("component").alias("group_md5"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each group, the one with the smallest id, with all its columns."""
    groups = near_duplicates(docs, id_col, text_col)
    kept = (groups.where(F.col("doc_id").eqNullSafe(F.col("group_id"))).groupBy("group_md5", "group_id").agg(F.min("text_md5").alias("text_md5")))
    return first_with_key(docs, row_key(id_col, text_col), kept.select(F.md5(F.concat_ws(":", F.col("group_id").cast("string"), "text_md5"))))
