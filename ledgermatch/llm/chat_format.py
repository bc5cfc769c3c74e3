"""Chat formatting: records of any known layout become one training text each.

Records arrive in several layouts: prompt and completion, instruction with input and
output, lists of messages, or one row per turn.  The layout is recognised by its
fingerprint, a hash of the sorted nested field paths, and a declarative mapping says
where the turns are.  All layouts meet in canonical turns ``(conv_id, turn, role, text)``.

The template marks each turn as ``<|turn|>role<|text|>text<|end|>`` and a line feed.
Inside roles and texts the two characters ``<|`` get a backslash between them, and a
backslash already there gets another, so no text can end its turn or start a new one, and
:func:`unescaped` restores every text exactly.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgermatch.llm.columns import text_or_empty

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"

_MESSAGES = "transform({list}, (m, i) -> struct(cast(i as bigint) as turn, m.{role} as role, m.{text} as text))"
_PAIR = "array(struct(0L as turn, 'user' as role, {asked} as text), struct(1L as turn, 'assistant' as role, {answer} as text))"
_INSTRUCTION = "concat_ws('\\n\\n', instruction, nullif(input, ''))"

# Field paths of each layout (without the conversation's id) and where its turns are.
LAYOUTS = {
    ("role", "text", "turn"): "array(struct(cast(turn as bigint) as turn, role, text))",
    ("messages[].content", "messages[].role"): _MESSAGES.format(list="messages", role="role", text="content"),
    ("conversations[].from", "conversations[].value"): _MESSAGES.format(list="conversations", role="`from`", text="value"),
    ("completion", "prompt"): _PAIR.format(asked="prompt", answer="completion"),
    ("prompt", "response"): _PAIR.format(asked="prompt", answer="response"),
    ("instruction", "output"): _PAIR.format(asked="instruction", answer="output"),
    ("input", "instruction", "output"): _PAIR.format(asked=_INSTRUCTION, answer="output"),
}
# Names that layouts use for the two usual speakers.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(kind: T.DataType, path: str = "") -> list[str]:
    """Sorted paths of all leaves of a type; ``[]`` stands for the elements of an array."""
    if isinstance(kind, T.StructType):
        return sorted(p for f in kind.fields for p in field_paths(f.dataType, f"{path}.{f.name}" if path else f.name))
    if isinstance(kind, T.ArrayType):
        return field_paths(kind.elementType, path + "[]")
    return [path]


def fingerprint(paths: list[str] | tuple[str, ...]) -> str:
    """Hash of a layout's field paths, the same whatever the order of the fields."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


_MAPPINGS = {fingerprint(paths): turns for paths, turns in LAYOUTS.items()}


def canonical_turns(records: DataFrame, id_col: str = "conv_id", extra: tuple[str, ...] = ()) -> DataFrame:
    """Turns ``(conv_id, turn, role, text)`` of records in any of the ``LAYOUTS``.

    Columns named in ``extra`` are no part of the layout.  An unknown layout raises
    ``ValueError`` with its field paths.  A NULL list of messages gives no turns; an empty
    table gives an empty result.
    """
    layout = records.drop(id_col, *extra)
    paths = field_paths(layout.schema)
    turns = _MAPPINGS.get(fingerprint(paths))
    if turns is None:
        raise ValueError(f"no mapping for records with the fields {paths}")
    turn = records.select(F.col(id_col).alias("conv_id"), F.explode(F.expr(turns)).alias("t")).select("conv_id", "t.*")
    known = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    return turn.withColumn("role", F.coalesce(known[F.col("role")], F.col("role")))


def escaped(text: Column) -> Column:
    """The text with a backslash inserted into every ``<|``, also where backslashes stand between the two."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    """The text that :func:`escaped` was given."""
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def format_chats(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One training text per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    ``loss_spans`` lists the ``start`` and ``length``, in code points of ``formatted``, of
    the texts of ``trained_role``; only these are trained on.

    Turns follow their number, then role and text if numbers tie; repeated rows are turns
    of their own.  A NULL role or text counts as empty, and rows without a ``conv_id``
    form one conversation.  A conversation becomes one text, so it must fit in memory.
    """
    turn = F.struct("turn", text_or_empty("role").alias("role"), text_or_empty("text").alias("text"))
    talks = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    pieces = F.transform("turns", lambda t: F.struct(
        F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT)).alias("head"), escaped(t["text"]).alias("body"),
        (t["role"] == trained_role).alias("trained")))
    formatted = F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"], F.lit(END))), "")
    # Walk over the pieces with the length so far; each step appends where its text starts.
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans"))

    def step(done: Column, piece: Column) -> Column:
        start, length = done["at"] + F.length(piece["head"]), F.length(piece["body"])
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct((start + length + len(END)).alias("at"),
                        F.when(piece["trained"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return (talks.select("conv_id", pieces.alias("pieces"))
            .select("conv_id", formatted.alias("formatted"), F.aggregate("pieces", nothing, step, lambda d: d["spans"]).alias("loss_spans")))


def parse_chats(chats: DataFrame) -> DataFrame:
    """Read formatted texts back: ``conv_id``, ``turns`` (role and text, in order),
    ``loss_text`` (all text under the loss spans) and ``formatted``."""
    parts = F.filter(F.split("formatted", r"<\|end\|>\n"), lambda p: p != "")
    turns = F.transform(parts, lambda p: F.struct(
        unescaped(F.substring_index(F.substring_index(p, TURN, -1), TEXT, 1)).alias("role"),
        unescaped(F.substring_index(p, TEXT, -1)).alias("text")))
    learned = F.transform("loss_spans", lambda s: unescaped(F.substring(F.col("formatted"), s["start"] + 1, s["length"])))
    return chats.select("conv_id", turns.alias("turns"), F.array_join(learned, "").alias("loss_text"), "formatted")
