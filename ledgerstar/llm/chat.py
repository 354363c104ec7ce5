"""Formatting conversations as training text, with the spans that count for the loss.

A conversation's turns are collected as structs, sorted, and joined into one
text.  Adjacent turns of one role share a block:

    <turn user>
    first text
    <and>
    second text of the same role
    </turn>

Each control string starts a line and follows no backslash.  Where a text holds
one, it gets a backslash more than it had, which reading takes away again, so
every text comes back exactly.  Roles are URL-encoded inside the block's mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CONTROL = r"(\\*)(<turn |<and>|</turn>)"
_OPEN, _AND, _CLOSE = "<turn ", "\n<and>\n", "\n</turn>\n"


def escape(text: Column) -> Column:
    """Mark control strings inside a text as plain text."""
    return F.regexp_replace(text, _CONTROL, r"\\$1$2")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"\\(\\*)(<turn |<and>|</turn>)", "$1$2")


def format_conversations(turns: DataFrame, learn: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans.

    ``turns`` has conv_id, turn, role, text.  ``loss_spans`` holds the start
    (from 0) and length, in characters of ``formatted``, of each text whose role
    is ``learn``, in order.

    Null roles and texts count as empty, a null turn number comes first, and
    turns with equal numbers are ordered by role and text; repeated rows are
    turns of their own.  Rows with a null conv_id form one conversation.  Other
    columns are ignored; an empty table gives no rows.  A conversation becomes
    one value, so it has to fit in memory once.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("_turns"))

    def role_at(i: Column) -> Column:
        return F.get("_turns", i).getField("role")

    def piece(t: Column, i: Column) -> Column:
        same = F.coalesce((i > 0) & (role_at(i - 1) == t["role"]), F.lit(False))
        more = F.coalesce(role_at(i + 1) == t["role"], F.lit(False))
        head = F.when(same, F.lit(_AND)).otherwise(
            F.concat(F.lit(_OPEN), F.url_encode(t["role"]), F.lit(">\n")))
        return F.struct(head.alias("head"), escape(t["text"]).alias("body"),
                        F.when(more, F.lit("")).otherwise(F.lit(_CLOSE)).alias("tail"),
                        (t["role"] == learn).alias("learn"))

    pieces = collected.select("conv_id", F.transform("_turns", piece).alias("_pieces"))
    empty = F.expr("struct(0 AS at, cast(array() AS array<struct<start:int,length:int>>) AS spans)")

    def place(done: Column, p: Column) -> Column:
        start = (done["at"] + F.length(p["head"])).cast("int")
        span = F.struct(start.alias("start"), F.length(p["body"]).alias("length"))
        return F.struct(
            (start + F.length(p["body"]) + F.length(p["tail"])).cast("int").alias("at"),
            F.when(p["learn"], F.concat(done["spans"], F.array(span)))
            .otherwise(done["spans"]).alias("spans"))

    text = F.array_join(F.transform("_pieces", lambda p: F.concat(p["head"], p["body"],
                                                                  p["tail"])), "")
    return pieces.select("conv_id", text.alias("formatted"),
                         F.aggregate("_pieces", empty, place)["spans"].alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation, in order."""
    blocks = F.filter(F.split(formatted, r"(?<=\n)</turn>\n"), lambda b: b != "")

    def block(b: Column) -> Column:
        role = F.url_decode(F.regexp_extract(b, r"\A<turn ([^>]*)>\n", 1))
        body = F.regexp_replace(F.regexp_replace(b, r"\A<turn [^>]*>\n", ""), r"\n\z", "")
        return F.transform(F.split(body, r"\n<and>\n", -1),
                           lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(blocks, block))


def learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss spans, unescaped, with nothing between."""
    return F.array_join(F.transform(
        loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads them back: what each holds and trains on.

    Returns conv_id, n_turns, turns_sha256 (of role, line break, text, line break
    for each turn), loss_chars, loss_sha256 and formatted_chars.
    """
    out = format_conversations(turns)
    read = out.select("conv_id", "formatted", read_turns(F.col("formatted")).alias("_read"),
                      learned_text(F.col("formatted"), F.col("loss_spans")).alias("_learned"))
    lines = F.array_join(F.transform("_read", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("_read").cast("bigint").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("_learned").cast("bigint").alias("loss_chars"),
        F.sha2("_learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
