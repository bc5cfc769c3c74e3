"""A very long text of repeated lines loses them all in time that grows with its length."""

from ledgermatch.llm.repeated_lines import remove_repeated_lines


def test_many_repeated_lines(spark):
    lines = [f"line {n} of a made up text" for n in range(80_000)]
    docs = spark.createDataFrame([(1, "\n".join(lines)), (2, "\n".join(["own start", *lines, "own end"]))], "doc_id bigint, text string")
    left = {r.doc_id: (r.text, r.n_removed) for r in remove_repeated_lines(docs).collect()}
    assert left == {1: ("\n".join(lines), 0), 2: ("own start\nown end", 80_000)}
