"""Chat transcripts rebuilt from an event log and rendered for training.

A conversation is logged as events in sequence: a ``message`` opens a turn,
``delta`` events append streamed text to it, ``edit`` replaces its text, and
``regenerate`` discards it so that new deltas start afresh.  The events of a
turn fold into its final text; the turns are then rendered one after another,

    <|im_start|>role
    text<|im_end|>

with a mask of the assistant texts, on which a model is trained.  Control
strings inside texts get a backslash behind their first character, one more
when they have some already, which can be undone exactly.

Turns are folded on their own, so only a conversation's final text has to come
together in one place.  Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"

#: What follows the first character of the control strings of this template and of common tokenizers:
#: <|im_start|> <|im_end|> <|startoftext|> <|endoftext|> <s> </s> <<SYS>> <</SYS>> [INST] [/INST]
CONTROL = r"(\|(?:im_start|im_end|startoftext|endoftext)\|>|/?s>|</?SYS>>|/?INST\])"

#: Events that start a turn's text anew.
STARTS = ["message", "edit", "regenerate"]


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def fold_events(events: DataFrame) -> DataFrame:
    """Final ``conv_id, turn, role, text`` of every turn.

    ``events`` has ``conv_id, seq, turn, event, role, text``.  Null texts are
    empty; an event that was logged twice counts once; events with equal
    ``seq`` are taken in the order of their names and texts.  The role is that
    of the last event that names one, else empty.  A turn whose log lacks its
    opening event keeps all its deltas.
    """
    event = F.struct("seq", "event", F.coalesce("text", F.lit("")).alias("text"), "role")
    log = events.groupBy("conv_id", "turn").agg(F.array_sort(F.collect_set(event)).alias("log"))
    opened = F.expr(f"array_max(transform(log, (e, k) -> IF(e.event IN ({', '.join(map(repr, STARTS))}), k, 0)))")
    return log.withColumn("opened", opened).select(
        "conv_id", "turn", F.coalesce(F.try_element_at(F.filter("log.role", F.isnotnull), F.lit(-1)), F.lit("")).alias("role"),
        F.expr("array_join(slice(log.text, opened + 1, size(log)), '')").alias("text"))


def render(turns: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_mask``.

    The mask lists the places (code points, end exclusive) of the assistant
    texts in ``formatted``.  Line breaks in a role become spaces.
    """
    head = F.concat(F.lit(OPEN), F.translate(escape(F.col("role")), "\n", " "), F.lit("\n"))
    parts = turns.select("conv_id", "turn", "role", head.alias("head"), escape(F.col("text")).alias("text"))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    size = F.length("head") + F.length("text") + len(CLOSE)
    start = F.coalesce(F.sum(size).over(before), F.lit(0)) + F.length("head")
    placed = parts.select("conv_id", F.struct(
        start.alias("start"), (start + F.length("text")).alias("end"), (F.col("role") == "assistant").alias("loss"),
        F.concat("head", "text", F.lit(CLOSE)).alias("part")).alias("p"))
    return placed.groupBy("conv_id").agg(F.array_sort(F.collect_list("p")).alias("p")).select(
        "conv_id", F.array_join("p.part", "").alias("formatted"),
        F.expr("transform(filter(p, x -> x.loss), x -> struct(x.start, x.end))").alias("loss_mask"))


def parse(formatted: DataFrame) -> DataFrame:
    """Read rendered conversations back: ``conv_id, turns`` (role and text) and ``loss_texts``."""
    blocks = F.slice(F.split("formatted", r"<\|im_end\|>\n"), 1, F.size(F.split("formatted", r"<\|im_end\|>\n")) - 1)
    turn = lambda b: F.struct(
        unescape(F.substring_index(b, "\n", 1).substr(F.lit(len(OPEN) + 1), F.length(b))).alias("role"),
        unescape(b.substr(F.instr(b, "\n") + 1, F.length(b))).alias("text"))
    under_mask = lambda m: unescape(F.substring("formatted", (m.start + 1).cast("int"), (m.end - m.start).cast("int")))
    return formatted.select("conv_id", "formatted", F.transform(blocks, turn).alias("turns"),
                            F.transform("loss_mask", under_mask).alias("loss_texts"))


def transcript_digests(formatted: DataFrame) -> DataFrame:
    """Counts and digests of rendered conversations, taken from what reads back out of them."""
    lines = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    loss = F.array_join("loss_texts", "")
    return parse(formatted).select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"), F.length(loss).cast("bigint").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"), F.length("formatted").cast("bigint").alias("formatted_chars"))
