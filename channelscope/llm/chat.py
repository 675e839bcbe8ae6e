"""Rebuild chat conversations from event logs and render them for training, in DataFrame operations only.

A log holds one row per event: ``conv_id``, ``seq`` (orders the events of a
conversation), ``message`` (names a message within it), ``kind``, ``role`` and
``text``.  A ``delta`` appends text to its message; an ``edit`` or a
``regenerate`` throws away what the message held and starts it anew.  Messages
stand in the order of their first events.

The template writes each turn as ``<|im_start|>role``, a line break, the text
and ``<|im_end|>`` with a line break.  Inside texts, ``<|`` becomes ``<\\|`` and
each ``<`` before backslashes and a bar gets one more backslash, so no text can
hold a control string and the original comes back exactly.  A conversation is
kept as an array of parts; ``trained`` marks the parts under the loss mask,
which are the assistant's texts alone.

Odd input: a null text or role is empty.  Events that a log repeats exactly
count once.  Events with one ``seq`` are taken in order of kind and text.  Rows
without ``conv_id`` form one conversation.  An empty log gives an empty result,
and only the named columns are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: What the two escapes replace; backslashes stand for themselves in a role, where line breaks are written as \n.
HIDE, HIDDEN = (r"<(\\*)\|", r"<\\$1|"), (r"<\\(\\*)\|", "<$1|")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, *HIDE)


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, *HIDDEN)


def messages(events: DataFrame) -> DataFrame:
    """``conv_id, first_seq, role, text``: every message as its events leave it."""
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role"))
    log = events.groupBy("conv_id", "message").agg(F.sort_array(F.array_distinct(F.collect_list(event))).alias("log"))
    starts = F.array_max(F.transform("log", lambda e, i: F.when(e["kind"].isin("edit", "regenerate"), i + 1).otherwise(1)))
    left = F.slice("log", F.col("start"), F.size("log"))
    return (log.withColumn("start", starts)
            .select("conv_id", F.col("log")[0]["seq"].alias("first_seq"), F.col("log")[0]["role"].alias("role"),
                    F.array_join(F.transform(left, lambda e: e["text"]), "").alias("text")))


def render(turns: DataFrame) -> DataFrame:
    """``conv_id, parts`` (``text, trained``) from messages; the texts of all parts together are the formatted chat."""
    role = F.regexp_replace(F.regexp_replace(escape(F.col("role")), r"\\", r"\\\\"), "\n", r"\\n")
    part = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    turn = F.array(part(F.concat(F.lit(START), role, F.lit("\n")), F.lit(False)),
                   part(escape(F.col("text")), F.col("role") == "assistant"), part(F.lit(END), F.lit(False)))
    return (turns.select("conv_id", F.struct("first_seq", turn.alias("parts")).alias("turn"))
            .groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.flatten(F.transform("turns", lambda t: t["parts"])).alias("parts")))


def formatted(parts: Column) -> Column:
    """The formatted chat as one text."""
    return F.array_join(F.transform(parts, lambda p: p["text"]), "")


def trained_text(parts: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(parts, lambda p: p["trained"]), lambda p: unescape(p["text"])), "")


def read_turns(chat: Column) -> Column:
    """An array of ``role, text`` read from a formatted chat."""
    def turn(written: Column) -> Column:
        role = F.substring_index(written, "\n", 1)
        text = F.substr(written, F.length(role) + 2)
        role = F.regexp_replace(F.substr(role, F.lit(len(START) + 1)), r"(?<!\\)((?:\\\\)*)\\n", "$1\n")
        return F.struct(unescape(F.regexp_replace(role, r"\\\\", r"\\")).alias("role"), unescape(text).alias("text"))

    written = F.split(chat, r"<\|im_end\|>\n")
    return F.transform(F.slice(written, F.lit(1), F.size(written) - 1), turn)


def digests(chats: DataFrame) -> DataFrame:
    """What rendered chats hold, read back from them: turns, text under the loss mask, lengths and digests."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (chats.select("conv_id", formatted(F.col("parts")).alias("chat"), trained_text(F.col("parts")).alias("trained"))
            .withColumn("turns", read_turns(F.col("chat")))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                    F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                    F.length("chat").cast("long").alias("formatted_chars")))
