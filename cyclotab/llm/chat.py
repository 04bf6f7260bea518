"""Chat conversations as training text, from messages made of typed parts.

Every part of a message is visited by its kind. Text is escaped, so that nothing
in it reads as a control string. Images, audio and documents leave a placeholder
in the text; what they refer to and how many tokens they expand to is recorded
beside it, in the order of the placeholders.

    <|turn|>user<|says|>What is this?
    <|image|><|end|><|turn|>assistant<|says|>A cyclotron.<|end|>
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One part of a message. A kind uses the fields that it needs; the others are null.
PART = "struct<type:string,text:string,ref:string,width:int,height:int,seconds:double,pages:int>"

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: Control strings of common chat templates besides all of the form <|name|>.
CONTROL_STRINGS = ("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<bos>", "<eos>", "<pad>", "<unk>",
                   "<start_of_turn>", "<end_of_turn>")

_REST = "|".join([r"\|\w+\|>", *(re.escape(s[1:]) for s in CONTROL_STRINGS)])
_CONTROL = rf"([<\[])(\\*+)(?={_REST})"
_ESCAPED = rf"([<\[])\\(\\*+)(?={_REST})"

#: Tokens that an attachment of each kind expands to: a token per image patch of
#: 28 by 28 points, 25 a second of audio, and 1,000 a page.
EXPANSION: dict[str, Callable[[Column], Column]] = {
    "image": lambda part: F.ceil(part["width"] / 28) * F.ceil(part["height"] / 28),
    "audio": lambda part: F.ceil(part["seconds"] * 25),
    "document": lambda part: part["pages"] * F.lit(1000),
}


def escaped(text: Column) -> Column:
    """``text`` with a backslash after the first character of each control string.
    Those that have backslashes there already get one more, so it can be undone."""
    return F.regexp_replace(text, _CONTROL, r"$1\\$2")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def text_part(text: Column) -> Column:
    """A list of one text part, for messages that are plain text."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), *[
        F.lit(None).cast(kind).alias(name) for name, kind in (
            ("ref", "string"), ("width", "int"), ("height", "int"), ("seconds", "double"), ("pages", "int"))]))


def _segment(text: Column, loss: Column, kind: Column, ref: Column, tokens: Column) -> Column:
    return F.struct(text.alias("text"), loss.alias("loss"), kind.alias("kind"), ref.alias("ref"),
                    tokens.cast("long").alias("tokens"))


def _markup(text: Column) -> Column:
    nothing = F.lit(None).cast("string")
    return _segment(text, F.lit(False), nothing, nothing, F.lit(None))


def _visited(part: Column, place: Column, learned: Column, expansion: dict[str, Callable[[Column], Column]]) -> Column:
    """The segment that a part leaves in its message. Parts stand on lines of their own."""
    line = F.when(place > 0, "\n").otherwise("")
    nothing = F.lit(None).cast("string")
    kind = F.coalesce(part["type"], F.lit("text"))
    known, tokens = F.lit("file"), F.lit(0).cast("long")
    for name, count in expansion.items():
        known = F.when(kind == name, name).otherwise(known)
        tokens = F.when(kind == name, F.coalesce(count(part).cast("long"), F.lit(0))).otherwise(tokens)
    return F.when(kind == "text", _segment(F.concat(line, escaped(F.coalesce(part["text"], F.lit("")))), learned,
                                           nothing, nothing, F.lit(None))) \
        .otherwise(_segment(F.concat(line, F.lit("<|"), known, F.lit("|>")), F.lit(False), known, part["ref"], tokens))


def format_conversations(messages: DataFrame, learned_roles: Sequence[str] = ("assistant",),
                         expansion: dict[str, Callable[[Column], Column]] | None = None) -> DataFrame:
    """One row per ``conv_id``: ``segments``, the conversation's text in order with
    whether it is under the loss mask, and ``attachments``, one per placeholder.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``parts``, an array of
    ``PART``; other columns are left out. Turns come in order, those without a
    number first, equal ones by role and text; repeated rows stay repeated. A
    null role, text or list of parts is empty. Parts of an unknown kind leave the
    placeholder <|file|> and count no tokens; a null part counts as an empty text.
    A conversation is one row, so it has to fit in one.
    """
    learned = F.coalesce(F.col("role").isin(*learned_roles), F.lit(False))
    content = F.transform(F.coalesce("parts", F.array().cast(f"array<{PART}>")), lambda part, place: _visited(
        part, place, learned, EXPANSION if expansion is None else expansion))
    head = F.concat(F.lit(TURN), escaped(F.coalesce("role", F.lit(""))), F.lit(SAYS))
    turns = messages.select("conv_id", F.struct("turn", F.concat(
        F.array(_markup(head)), content, F.array(_markup(F.lit(END)))).alias("segments")).alias("turn"))
    whole = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")).select(
        "conv_id", F.flatten("turns.segments").alias("all"))
    return whole.select(
        "conv_id",
        F.transform("all", lambda s: F.struct(s["text"].alias("text"), s["loss"].alias("loss"))).alias("segments"),
        F.transform(F.filter("all", lambda s: s["kind"].isNotNull()), lambda s: F.struct(
            s["kind"].alias("kind"), s["ref"].alias("ref"), s["tokens"].alias("tokens"))).alias("attachments"))


def full_text(segments: str = "segments") -> Column:
    """The whole formatted text of a conversation."""
    return F.array_join(F.col(segments)["text"], "")


def learned_text(segments: str = "segments") -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def read_turns(text: Column) -> Column:
    """Role and text of each turn of a formatted text, with placeholders as they stand."""
    def turn(raw: Column) -> Column:
        sides = F.split(raw, re.escape(SAYS), 2)
        return F.struct(unescaped(F.substring(sides[0], len(TURN) + 1, 1 << 30)).alias("role"),
                        unescaped(sides[1]).alias("text"))

    parts = F.split(text, re.escape(END))
    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: per ``conv_id`` the
    turns and the learned text as counts and SHA-256 digests, and the length."""
    read = formatted.select("conv_id", full_text().alias("whole"), learned_text().alias("learned"))
    read = read.select("*", read_turns(F.col("whole")).alias("turns"))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""),
               256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("whole").cast("long").alias("formatted_chars"))
