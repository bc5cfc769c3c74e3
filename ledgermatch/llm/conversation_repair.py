"""Repair of the turn structure of conversations at the least cost.

A sound conversation has an optional system turn and then pairs of a user's and an assistant's turn.  Every
given turn is kept, given another role or deleted, and empty turns are inserted.  The
edits of a conversation, one letter each, are its audit: ``D`` delete, ``I`` insert, ``K`` keep and ``R`` change the role.

First a table of costs is filled from the last turn to the first: what it takes to finish from
each place in each of four states.  Edits that attain it are the optimal arcs between these nodes.  A path
is then ranked without walking along it: nodes are ranked by their first letter, and in every
round by the rank so far and the rank of the node that many letters ahead, which doubles the
length of audit that a rank stands for, and the pointers with it.  Equal letters lead
from a node to the same node, so the least rank fixes the path, and the doubled pointers list it.

Turns are numbered by Spark across tasks.  A long conversation is solved in segments, each for
all states in which it may begin and end; only costs and audits of segments meet in one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermatch.llm.columns import text_or_empty
from ledgermatch.operators.sequence import with_rank
from ledgermatch.session import materialize

SEGMENT = 1 << 12
DELETE, INSERT, CHANGE, CUT_OFF = 4, 3, 3, 3
NEVER = 1 << 50
# States: at the start, after a system turn, after a user's and after an assistant's turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = np.array([USER, USER, ASSISTANT, USER])
LETTERS = np.frombuffer(b"\0DIKR", np.uint8)
PATHS = "array<struct<start: int, end: int, cost: bigint, audit: string>>"
SUMMARY = f"conversation string, segment bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, head string, tail string, paths {PATHS}"


def _kept(initial: np.ndarray) -> np.ndarray:
    """State after keeping a turn with this initial, for each state before it; -1 where that is no sound conversation."""
    after = np.full((len(initial), 4), -1)
    after[initial == "s", START] = SYSTEM
    after[np.ix_(initial == "u", [START, SYSTEM, ASSISTANT])] = USER
    after[initial == "a", USER] = ASSISTANT
    return after


def _costs(starts: np.ndarray, sizes: np.ndarray, ends: np.ndarray, must_go: np.ndarray, cut: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """Cost to finish from each node.  The nodes of a run of turns are one row per turn and one for its end, by state."""
    costs = np.full((int((sizes + 1).sum()), 4), NEVER)
    first = np.cumsum(sizes + 1) - sizes - 1

    def with_inserts(cost: np.ndarray) -> np.ndarray:
        for _ in range(3):
            cost = np.minimum(cost, cost[:, FOLLOWING] + INSERT)
        return cost

    costs[first + sizes] = with_inserts(ends)
    for back in range(1, int(sizes.max(initial=0)) + 1):
        run = np.flatnonzero(sizes >= back)
        turn, node = starts[run] + sizes[run] - back, first[run] + sizes[run] - back
        later = costs[node + 1]
        stay = np.where(must_go[turn], NEVER, CUT_OFF * cut[turn])[:, None]
        keep = np.where(kept[turn] >= 0, np.take_along_axis(later, np.maximum(kept[turn], 0), 1) + stay, NEVER)
        costs[node] = with_inserts(np.minimum(np.minimum(later + DELETE, keep), later[:, FOLLOWING] + CHANGE + stay))
    return np.minimum(costs, NEVER)


def _audits(costs: np.ndarray, turn: np.ndarray, must_go: np.ndarray, cut: np.ndarray, kept: np.ndarray, begins: np.ndarray) -> list[str]:
    """Least audit from each node in ``begins``.  ``turn`` is the turn of each row of nodes, or -1 at an end."""
    rows, states = np.indices(costs.shape)
    here, given = costs.ravel(), np.repeat(turn, 4) >= 0
    at = np.maximum(turn, 0)
    stay = np.where(must_go[at], NEVER, CUT_OFF * cut[at])[:, None] if len(must_go) else np.zeros((len(turn), 1), np.int64)
    kept = kept[at] if len(must_go) else np.full(costs.shape, -1)
    ahead = np.minimum(rows + 1, len(costs) - 1)
    following = FOLLOWING[states]
    arcs = [(ahead * 4 + states, np.full(costs.shape, DELETE), given), (rows * 4 + following, np.full(costs.shape, INSERT), True),
            (ahead * 4 + kept, np.where(kept >= 0, stay, NEVER), given), (ahead * 4 + following, CHANGE + stay + 0 * rows, given)]
    rank, pointer = np.zeros(len(here), np.int64), np.arange(len(here))
    for letter in range(len(arcs), 0, -1):
        target, cost, possible = (np.ravel(x) for x in arcs[letter - 1])
        optimal = (here < NEVER) & possible & (cost < NEVER) & (cost + here[np.maximum(target, 0)] == here)
        rank[optimal], pointer[optimal] = letter, target[optimal]
    first_letter, doubled = rank, [pointer]
    length = (rank > 0).astype(np.int64)
    while (length[doubled[-1]] > 0).any():
        pointer = doubled[-1]
        # The rank of an audit of twice the length: by its first half, then by its second.
        rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)[1]
        length = length + length[pointer]
        doubled.append(pointer[pointer])
    counts = length[begins]
    node, step = np.repeat(begins, counts), np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    for bit, pointer in enumerate(doubled):
        node = np.where(step >> bit & 1, pointer[node], node)
    text = LETTERS[first_letter[node]].tobytes().decode()
    edges = np.concatenate([[0], np.cumsum(counts)])
    return [text[a:b] for a, b in zip(edges, edges[1:])]


def solved_segments(table: pa.Table) -> pa.RecordBatch:
    """Faults, costs and least audits of whole segments, from their turns in order."""
    conversation, segment = (np.asarray(table[c].to_pylist(), object) for c in ("conversation", "segment"))
    number, long = (table[c].to_numpy() for c in ("number", "long"))
    initial = np.array(table["initial"].to_pylist(), "U1")
    blank, duplicate, cut = (table[c].to_numpy().astype(bool) for c in ("blank", "duplicate", "cut"))
    duplicate &= ~blank
    must_go = blank | duplicate
    cut = cut & ~must_go
    starts = np.flatnonzero((number - 1) % SEGMENT == 0)
    sizes = np.diff(np.append(starts, len(number)))
    # A short conversation ends in a sound state; a segment of a long one is solved for each end by itself.
    sound = np.array([0, NEVER, NEVER, 0])
    single = np.where(np.eye(4, dtype=bool), 0, NEVER)
    wanted = [(i, end) for i, s in enumerate(starts) for end in (range(4) if long[s] else [-1])]
    runs = np.array([i for i, _ in wanted], int)
    ends = np.array([sound if end < 0 else single[end] for _, end in wanted])
    kept = _kept(initial)
    costs = _costs(starts[runs], sizes[runs], ends, must_go, cut.astype(np.int64), kept)
    lengths = sizes[runs] + 1
    firsts = np.cumsum(lengths) - lengths
    within = np.arange(lengths.sum()) - np.repeat(firsts, lengths)
    turn = np.where(within < np.repeat(sizes[runs], lengths), np.repeat(starts[runs], lengths) + within, -1)
    begins = [(k, start) for k, (i, end) in enumerate(wanted) for start in (range(4) if end >= 0 else [START]) if costs[firsts[k], start] < NEVER]
    nodes = np.array([firsts[k] * 4 + start for k, start in begins], int)
    paths: list[list[dict]] = [[] for _ in starts]
    for (k, start), node, audit in zip(begins, nodes, _audits(costs, turn, must_go, cut.astype(np.int64), kept, nodes)):
        i, end = wanted[k]
        paths[i].append({"start": start, "end": end, "cost": int(costs.flat[node]), "audit": audit})
    pair = np.char.add(initial[:-1], initial[1:])
    apart = np.append(~np.isin(pair, ["su", "ua", "au"]), False)
    apart[starts[1:] - 1] = False
    total = [np.add.reduceat(x.astype(np.int64), starts) for x in (blank, duplicate, cut, apart)]
    return pa.RecordBatch.from_arrays(
        [pa.array(conversation[starts], pa.string()), pa.array(segment[starts], pa.int64()), *map(pa.array, total), pa.array(initial[starts].tolist(), pa.string()),
         pa.array(initial[starts + sizes - 1].tolist(), pa.string()), pa.array(paths, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())])))],
        ["conversation", "segment", "blank", "duplicate", "truncated", "illegal", "head", "tail", "paths"])


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Solve segments as soon as all their turns have arrived; batches may end inside one."""
    waiting = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if waiting is None else pa.concat_tables([waiting, table])
        starts = np.flatnonzero((table["number"].to_numpy() - 1) % SEGMENT == 0)
        if len(starts) > 1:
            yield solved_segments(table.slice(0, starts[-1]))
            table = table.slice(starts[-1])
        waiting = table
    if waiting is not None and waiting.num_rows:
        yield solved_segments(waiting)


def _joined(table: pa.Table) -> pa.Table:
    """A long conversation from its segments: the cheapest audit, of equals the least, for each state reached."""
    rows = table.sort_by("segment").to_pylist()
    reached = {START: (0, "")}
    for row in rows:
        following: dict[int, tuple[int, str]] = {}
        for path in row["paths"]:
            if path["start"] in reached:
                cost, audit = reached[path["start"]]
                found = (cost + path["cost"], audit + path["audit"])
                following[path["end"]] = min(found, following.get(path["end"], found))
        reached = following
    cost, audit = min(reached[end] for end in (START, ASSISTANT) if end in reached)
    between = sum(a["tail"] + b["head"] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    total = {c: sum(r[c] for r in rows) for c in ("blank", "duplicate", "truncated", "illegal")}
    total["illegal"] += between
    return pa.table({"conversation": [rows[0]["conversation"]], **{c: [n] for c, n in total.items()}, "cost": [cost], "audit": [audit]})


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns of each repaired conversation: place, number of the given turn (below 0 if inserted) and new role, if any."""
    for batch in batches:
        for conversation, audit in zip(batch["conversation"].to_pylist(), batch["audit"].to_pylist()):
            letters = np.frombuffer(audit.encode(), np.uint8)
            stays, given = letters != ord("D"), np.cumsum(letters != ord("I"))
            place, left = np.arange(1, stays.sum() + 1), letters[stays]
            number = np.where(left == ord("I"), -place, given[stays])
            # Sound conversations of odd length begin with a system turn.
            role = np.where((place - len(place) % 2) % 2 == 1, "user", "assistant")
            yield pa.RecordBatch.from_arrays([pa.array([conversation] * len(place), pa.string()), pa.array(place), pa.array(number), pa.array(role, pa.string(), mask=left == ord("K"))],
                                             ["conversation", "place", "number", "new_role"])


def _text_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest of each conversation's lines, which arrive in order; only one line is held at a time."""
    current, total = None, sha256()
    for batch in batches:
        done = []
        for conversation, line in zip(batch["conversation"].to_pylist(), batch["line"].to_pylist()):
            if conversation != current:
                done.append((current, total.hexdigest()))
                current, total = conversation, sha256(line.encode())
            else:
                total.update(b"\n" + line.encode())
        yield _digest_rows(done)
    yield _digest_rows([(current, total.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    rows = [r for r in rows if r[0] is not None]
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], pa.string()) for i in (0, 1)], ["conversation", "repaired_sha256"])


def _key(conv_id: str) -> Column:
    """A key that is never NULL and keeps conversations without an id apart from all others."""
    return F.coalesce(F.concat(F.lit("="), F.col(conv_id).cast("string")), F.lit(""))


def numbered_turns(turns: DataFrame) -> DataFrame:
    """The turns with their faults and their number in the conversation, by turn (NULL first), role and text."""
    said = F.md5(F.concat_ws("\n", text_or_empty("role"), text_or_empty("text")))
    last = F.regexp_extract(text_or_empty("text"), r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    rows = turns.select(_key("conv_id").alias("conversation"), "turn", text_or_empty("role").alias("role"), text_or_empty("text").alias("text"),
                        said.alias("said"), (last == "").alias("blank"), (~last.isin(".", "!", "?")).alias("cut"), F.monotonically_increasing_id().alias("row"))
    ranked = with_rank(rows, ["conversation"], [F.col("turn").asc_nulls_first(), F.col("role"), F.col("said"), F.col("row")], "number", "turns")
    return materialize(ranked.drop("row"))


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """A report with one row per conversation, and the turns of the repaired conversations.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  The report has ``conv_id``,
    ``gaps`` (turn numbers missing between the least and the greatest), ``blank``, ``duplicate`` and ``truncated`` (turns by their
    first fault: without text, with a role and text seen earlier, without a mark at the end of a sentence),
    ``illegal`` (neighbours that cannot follow each other), ``cost``, ``audit`` and
    ``repaired_sha256`` (of all ``role:text``, joined by line feeds).  The repaired turns
    have ``conversation`` (a key made from the id), ``place``, ``role`` and ``text``.

    Blank and repeated turns are always deleted.  Ids in ``conversations`` are reported even if no turn is left of them.
    A NULL role or text counts as empty, and turns without ``conv_id`` are one conversation.  Turns with the same number follow role and text.
    An empty table gives an empty report; other columns are ignored.
    """
    numbered = numbered_turns(turns)
    narrow = numbered.select("conversation", "number", "said", "blank", "cut", F.substring("role", 1, 1).alias("initial"), (F.col("turns") > SEGMENT).alias("long"))
    first = narrow.groupBy("conversation", "said").agg(F.min("number").alias("first"))
    marked = (narrow.join(first, ["conversation", "said"]).withColumn("duplicate", F.col("number") > F.col("first"))
              .withColumn("segment", F.expr(f"(number - 1) div {SEGMENT}")).drop("said", "first"))
    segments = materialize(marked.repartition("conversation", "segment").sortWithinPartitions("conversation", "number").mapInArrow(_solve, SUMMARY))
    counts = ["blank", "duplicate", "truncated", "illegal"]
    short = F.col("paths")[0]["end"] < 0
    solved = materialize(segments.where(short).select("conversation", *counts, F.col("paths")[0]["cost"].alias("cost"), F.col("paths")[0]["audit"].alias("audit"))
                         .union(segments.where(~short).groupBy("conversation").applyInArrow(
                             _joined, "conversation string, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string")))
    edits = solved.select("conversation", "audit").mapInArrow(_edits, "conversation string, place bigint, number bigint, new_role string")
    repaired = (edits.join(numbered.select("conversation", "number", "role", "text"), ["conversation", "number"], "left")
                .select("conversation", "place", F.coalesce("new_role", "role").alias("role"), text_or_empty("text").alias("text")))
    lines = repaired.select("conversation", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    digests = lines.repartition("conversation").sortWithinPartitions("conversation", "place").mapInArrow(_text_digests, "conversation string, repaired_sha256 string")
    gaps = (numbered.groupBy("conversation", "turn").agg(F.lit(1)).groupBy("conversation")
            .agg((F.max("turn") - F.min("turn") + 1 - F.count("turn")).alias("gaps")))
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    report = (ids.distinct().withColumn("conversation", _key("conv_id")).join(solved, "conversation", "left").join(gaps, "conversation", "left").join(digests, "conversation", "left"))
    zero = [F.coalesce(c, F.lit(0)).alias(c) for c in ("gaps", *counts, "cost")]
    return report.select("conv_id", *zero, F.coalesce("audit", F.lit("")).alias("audit"),
                         F.coalesce("repaired_sha256", F.lit(sha256().hexdigest())).alias("repaired_sha256")), repaired
