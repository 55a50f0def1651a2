"""Chat formatting with a grammar that reads its own output back.

A conversation becomes one text:

    <turn "user">How are you?</turn>
    <turn "assistant">Fine.</turn>

The role is a JSON string.  A deterministic parser reads the rendered text again.
A turn that it does not recover as it was, because the text holds the template's
own control strings, is escaped: each ``<turn`` or ``</turn`` in it gets a backslash
after the ``<``, in front of any that are there already.  So the format is
reversible for every text, and other texts stay as they are.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "</turn>"
_CONTROL = re.compile(r"<(\\*/?turn)")
_ESCAPED = re.compile(r"<\\(\\*/?turn)")
_HEAD = re.compile(r'<turn ("(?:[^"\\]|\\.)*")>')
_BARE = re.compile(r"</?turn")

Turn = tuple[str, str]


def escape(text: str) -> str:
    return _CONTROL.sub(r"<\\\1", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"<\1", text)


def parse(rendered: str) -> list[tuple[str, int, int]] | None:
    """Role, begin and end of the body of each turn; None if the text does not follow the grammar."""
    turns, at = [], 0
    while at < len(rendered):
        head = _HEAD.match(rendered, at)
        control = head and _BARE.search(rendered, head.end())
        if not control or not rendered.startswith(END + "\n", control.start()):
            return None
        turns.append((unescape(json.loads(head[1])), head.end(), control.start()))
        at = control.start() + len(END) + 1
    return turns


def read_turns(rendered: str) -> list[Turn] | None:
    """The turns of a rendered conversation."""
    turns = parse(rendered)
    return None if turns is None else [(role, unescape(rendered[a:b])) for role, a, b in turns]


def render(turns: list[Turn]) -> str:
    """The conversation as one text from which :func:`read_turns` recovers ``turns`` exactly."""
    def one(role: str, text: str) -> str:
        return f"<turn {json.dumps(escape(role), ensure_ascii=False)}>{text}{END}\n"

    rendered = "".join(one(role, text) for role, text in turns)
    if read_turns(rendered) != turns:
        parts = [one(*turn) for turn in turns]
        parts = [part if read_turns(part) == [turn] else one(turn[0], escape(turn[1])) for part, turn in zip(parts, turns)]
        rendered = "".join(parts)
        if read_turns(rendered) != turns:
            raise ValueError("a conversation cannot be read back from its rendered text")
    return rendered


def format_conversations(conversations: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Render conversations (``conv_id``, ``turn``, ``role``, ``text``), one row each.

    Returns ``conv_id``, ``formatted`` and ``loss``, the spans (begin, end in code points) of
    ``formatted`` that hold the texts of ``learned_role``, on which a model is trained.
    Turns are in order of ``turn``; equal ones in order of role and text, and repeated rows
    stay.  A null role or text is empty.
    """
    @F.arrow_udf("struct<formatted string, loss array<struct<begin int, end int>>>")
    def rendered(column: pa.Array) -> pa.Array:
        made = []
        for turns in column.to_pylist():
            text = render([(t["role"], t["text"]) for t in turns])
            made.append({"formatted": text, "loss": [{"begin": a, "end": b} for role, a, b in parse(text) if role == learned_role]})
        return pa.array(made, pa.struct([("formatted", pa.string()), ("loss", pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))]))

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (
        conversations.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select("conv_id", rendered("turns").alias("made")).select("conv_id", "made.*")
    )


def read_back(formatted: DataFrame) -> DataFrame:
    """What a reader finds in the output of :func:`format_conversations`.

    Returns ``conv_id``, ``turns`` (array of role and text), ``learned`` (the unescaped text under
    the loss spans, joined) and ``formatted_chars``.
    """
    @F.arrow_udf("struct<turns array<struct<role string, text string>>, learned string>")
    def read(text: pa.Array, loss: pa.Array) -> pa.Array:
        made = [{"turns": [{"role": r, "text": t} for r, t in read_turns(f)],
                 "learned": "".join(unescape(f[s["begin"]:s["end"]]) for s in spans)}
                for f, spans in zip(text.to_pylist(), loss.to_pylist())]
        return pa.array(made, pa.struct([("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("learned", pa.string())]))

    return formatted.select("conv_id", read("formatted", "loss").alias("found"), F.length("formatted").alias("formatted_chars")).select(
        "conv_id", "found.*", "formatted_chars")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format ``conversations`` and describe each by what can be read back from its text.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (over role and text of each turn, each followed by a
    newline), ``loss_chars`` and ``loss_sha256`` (of the text that a model learns from) and
    ``formatted_chars``.
    """
    found = read_back(format_conversations(conversations))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return found.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))
