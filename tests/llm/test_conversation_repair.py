"""Repairs of small made-up conversations against a plain search over all edits."""

from __future__ import annotations

import heapq
import random
import re
from hashlib import sha256

import pytest

from ledgermatch.llm import conversation_repair
from ledgermatch.llm.conversation_repair import repair_conversations

SCHEMA = "conv_id bigint, turn bigint, role string, text string, place int"


def cheapest(turns: list[tuple[str, str]]) -> tuple:
    """Faults, cost, audit and repaired lines by a search that tries edits in the order of cost and letters."""
    faults, seen = [], set()
    for role, text in turns:
        blank, last = not text.strip(" \t\n\x0b\x0c\r"), text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        faults.append("blank" if blank else "duplicate" if (role, text) in seen else "truncated" if last not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, roles, lines = heapq.heappop(heap)
        state = (at, "" if not roles else roles[-1])
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            break
        if state in done:
            continue
        done.add(state)
        options = []
        for name in ("user", "assistant"):
            options.append((cost + 3, audit + "I", at, roles + name[0], (*lines, f"{name}:")))
        if at < len(turns):
            role, text = turns[at]
            options.append((cost + 4, audit + "D", at + 1, roles, lines))
            if faults[at] not in ("blank", "duplicate"):
                cut = 3 * (faults[at] == "truncated")
                options.append((cost + cut, audit + "K", at + 1, roles + (role[:1] or "-"), (*lines, f"{role}:{text}")))
                for name in ("user", "assistant"):
                    options.append((cost + 3 + cut, audit + "R", at + 1, roles + name[0], (*lines, f"{name}:{text}")))
        for option in options:
            if re.fullmatch("s?(ua)*u?", option[3]):
                heapq.heappush(heap, option)
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    illegal = sum((a[0][:1] + b[0][:1]) not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
    return (*counts, illegal, cost, audit, sha256("\n".join(lines).encode()).hexdigest())


def in_order(rows: list[tuple]) -> list[tuple]:
    def said(r):
        from hashlib import md5
        return md5(f"{r[2] or ''}\n{r[3] or ''}".encode()).hexdigest()
    return [(r[2] or "", r[3] or "") for r in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", said(r)))]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    texts = ["", " \n", "Yes.", "No!", "and", "Why? ", "é", None]
    table = [(c, rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), rng.choice([*texts, f"{c}.", f"{rng.random()}!", f"{rng.random()}"]), 1)
             for c in range(150) for _ in range(rng.randrange(1, 9))]
    return table + [(None, 3, "user", "Hi.", 1), (None, 9, "assistant", "Hi.", 1)] + [(999, n % 7, ["user", "assistant", "system"][n % 3], f"{n}" + "." * (n % 4), 1) for n in range(60)]


def test_equals_a_plain_search(spark, rows):
    check(spark, rows)


def test_long_conversations_are_solved_in_segments(spark, rows):
    """The same conversations, cut after every five turns."""
    table = conversation_repair.numbered_turns(spark.createDataFrame(rows, SCHEMA)).toPandas()
    by_name = {f"={c}" if c is not None else "": [r for r in rows if r[0] == c] for c in {r[0] for r in rows}}
    import pyarrow as pa
    size, conversation_repair.SEGMENT = conversation_repair.SEGMENT, 5
    try:
        for name, own in table.groupby("conversation"):
            own = own.sort_values("number")
            own = own.assign(duplicate=own.duplicated("said"), initial=own.role.str[:1], long=len(own) > 5, segment=(own.number - 1) // 5)
            result = conversation_repair.solved_segments(pa.Table.from_pandas(own, preserve_index=False))
            expected = cheapest(in_order(by_name[name]))
            if len(own) > 5:
                whole = conversation_repair._joined(pa.Table.from_batches([result])).to_pylist()[0]
                assert tuple(whole[c] for c in ("blank", "duplicate", "truncated", "illegal", "cost", "audit")) == expected[:-1]
    finally:
        conversation_repair.SEGMENT = size


def check(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    others = spark.createDataFrame([(-3,), (None,)], "conv_id bigint")
    report = {r.conv_id: r for r in repair_conversations(docs, others)[0].collect()}
    assert len(report) == len({r[0] for r in rows}) + 1
    for conv_id in {r[0] for r in rows}:
        own, r = [x for x in rows if x[0] == conv_id], report[conv_id]
        assert (r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, r.repaired_sha256) == cheapest(in_order(own))
        turns = {x[1] for x in own if x[1] is not None}
        assert r.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
    assert tuple(report[-3]) == (-3, 0, 0, 0, 0, 0, 0, "", sha256().hexdigest())


def test_a_conversation_of_several_segments(spark):
    turns = [(1, n, ["user", "assistant"][n % 2], f"{n}.", 0) for n in range(9001)]
    report, repaired = repair_conversations(spark.createDataFrame(turns, SCHEMA))
    assert [(r.cost, r.audit) for r in report.collect()] == [(3, "K" * 9001 + "I")]
    assert repaired.count() == 9002
    assert repair_conversations(spark.createDataFrame([], SCHEMA))[0].count() == 0
