"""Conversations as training text that can be read back exactly.

A turn is written as ``### role: text </turn>`` and a line break. The parser is deterministic: it
splits at ``" </turn>\\n"``, takes the role up to the first plain colon, and drops the backslash
before any character. Most conversations read back unchanged as they are. Where one does not,
because a text holds a marker or a backslash, its conflicting characters get a backslash each. The
result is parsed again and compared, and must then be identical.

The loss mask says for each turn how many characters at its end, before the closing marker, count for
the loss: all of an assistant's text, nothing of others. Null roles and texts are empty. Turns are
ordered by number; those of equal or no number by role and text, and repeated rows stay repeated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLOSE = " </turn>\n"
LEARNT_ROLE = "assistant"


def _render(turns: Column, escaped: bool) -> Column:
    """Turns as text; escaped, with a backslash before each character that could mislead the parser."""
    role = lambda t: F.regexp_replace(t["role"], r"[\\:<]", r"\\$0") if escaped else t["role"]
    text = lambda t: F.regexp_replace(t["text"], r"\\|<(?=/turn>)", r"\\$0") if escaped else t["text"]
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit("### "), role(t), F.lit(": "), text(t), F.lit(CLOSE))), "")


def _parts(formatted: Column) -> Column:
    """What stands before each closing marker."""
    parts = F.split(formatted, CLOSE)
    return F.slice(parts, 1, F.size(parts) - 1)


_HEAD = r"(?s)^### ((?:[^:\\]++|\\.)*+): "


def _plain(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def parse(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation holds."""
    return F.transform(_parts(formatted), lambda p: F.struct(
        _plain(F.regexp_extract(p, _HEAD, 1)).alias("role"), _plain(F.regexp_replace(p, _HEAD, "")).alias("text")))


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row for each conversation (conv_id, turn, role, text): conv_id, formatted, loss_tail, identical.

    ``loss_tail`` is the loss mask: for each turn, how many of its last characters count.
    ``identical`` says that parsing gave the turns back, which holds for every conversation.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    turns = grouped.select("conv_id", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))
    plain = turns.withColumn("plain", _render(F.col("turns"), escaped=False))
    chosen = F.when(parse(F.col("plain")) == F.col("turns"), F.col("plain")).otherwise(_render(F.col("turns"), escaped=True))
    formatted = plain.select("conv_id", "turns", chosen.alias("formatted"))
    tail = lambda p: F.when(_plain(F.regexp_extract(p, _HEAD, 1)) == LEARNT_ROLE, F.length(F.regexp_replace(p, _HEAD, ""))).otherwise(0)
    return formatted.select("conv_id", "formatted", F.transform(_parts(F.col("formatted")), tail).alias("loss_tail"), (parse(F.col("formatted")) == F.col("turns")).alias("identical"))


def learnt_text(formatted: Column, loss_tail: Column) -> Column:
    """All text under the loss mask, without escapes and with nothing in between."""
    under = F.zip_with(_parts(formatted), loss_tail, lambda p, n: _plain(F.substring(p, F.length(p) - n + 1, n)))
    return F.array_join(under, "")


def digests(conversations: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what is read back from formatted conversations."""
    read = conversations.select("conv_id", parse(F.col("formatted")).alias("turns"), learnt_text(F.col("formatted"), F.col("loss_tail")).alias("learnt"), F.length("formatted").alias("n"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"), F.sha2("learnt", 256).alias("loss_sha256"), F.col("n").cast("long").alias("formatted_chars"))
