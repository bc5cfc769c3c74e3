"""Which buckets a round of near-duplicate search looks at, and that its pairs do not depend on the order of rows."""

from ledgermatch.llm import near_duplicates as near

MEMBERS = "key bigint, text string, size bigint, draws binary, group string"
DRAWS = bytes(2 * near.DRAWS)


def test_settled_and_unchanged_buckets_are_left_out(spark):
    members = spark.createDataFrame([(key, text, 2, DRAWS, None) for key, text in [(1, "a"), (1, "b"), (2, "a"), (2, "c")]], MEMBERS)
    groups = spark.createDataFrame([("a", "a"), ("b", "a")], "node string, component string")
    first = near._unsettled(members, groups)
    assert {(r.key, r.text, r.group, r.changed) for r in first.collect()} == {(2, "a", "a", True), (2, "c", "c", True)}
    assert [tuple(r) for r in near._near_pairs(first, 1).collect()] == [("a", "c")]
    again = near._unsettled(first, groups)
    assert {r.changed for r in again.collect()} == {False}
    assert near._near_pairs(again, 2).isEmpty()


def test_equally_near_texts_are_met_in_one_order(spark):
    rows = [(1, f"t{n:02}", 30, DRAWS, None) for n in range(30)]
    groups = spark.createDataFrame([], "node string, component string")

    def pairs(rows):
        found = near._near_pairs(near._unsettled(spark.createDataFrame(rows, MEMBERS).coalesce(1), groups), 1)
        return {tuple(r) for r in found.collect()}

    assert pairs(rows) == pairs(rows[::-1]) != set()
