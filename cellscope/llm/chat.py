"""Rebuilding chats from their event log and formatting them for training.

A message is written piece by piece, changed and generated again; each of these
is an event.  Folding the events in order leaves the final messages, which are
rendered with marks around each turn.  A mark inside a text is told apart by a
backslash put into it, which reading takes out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

START, END = "<|im_start|>", "<|im_end|>\n"


def events_of_rows(rows: DataFrame) -> DataFrame:
    """A finished chat table (conv_id, turn, role, text) as a log in which
    every row is one whole message, also if a row or turn is repeated."""
    order = F.row_number().over(
        Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return rows.select("conv_id", order.alias("message"), order.alias("seq"), F.lit("message").alias("kind"), "role", "text")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages of a log with conv_id, message, seq, kind, role and text.

    A ``delta`` adds its text to the message; ``message``, ``edit`` and
    ``regeneration`` start the text anew.  Events of a message apply in the
    order of seq, equal ones in that of their text.  The role is the last one
    given.  A null text is empty; a null kind counts as a delta.
    """
    anew = F.coalesce(F.col("kind") != "delta", F.lit(False))
    event = F.struct("seq", (~anew).alias("adds"), F.coalesce("text", F.lit("")).alias("text"))
    last = F.max(F.when(anew, event))
    return (events.groupBy("conv_id", "message")
            .agg(F.array_sort(F.collect_list(event)).alias("log"), last.alias("last"),
                 F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"))
            .select("conv_id", "message", "role",
                    F.array_join(F.transform(F.filter("log", lambda e: F.col("last").isNull() | (e >= F.col("last"))),
                                             lambda e: e["text"]), "").alias("text")))


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def _plain(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def render(messages: DataFrame) -> DataFrame:
    """Formatted chats: conv_id and segments, one per message in order.

    The chat's text is that of all segments in a row.  ``loss_start`` and
    ``loss_length`` say which characters of a segment the model learns to
    write: an assistant's text, and nothing of other roles.
    """
    # A role is URL-encoded, which leaves usual names as they are.
    head = F.concat(F.lit(START), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n"))
    body = _escaped(F.coalesce("text", F.lit("")))
    learnt = F.coalesce(F.col("role") == "assistant", F.lit(False))
    segment = F.struct("message", F.concat(head, body, F.lit(END)).alias("text"),
                       F.length(head).alias("loss_start"), F.when(learnt, F.length(body)).otherwise(0).alias("loss_length"))
    return (messages.select("conv_id", segment.alias("s")).groupBy("conv_id")
            .agg(F.array_sort(F.collect_list("s")).alias("s"))
            .select("conv_id", F.transform("s", lambda s: s.dropFields("message")).alias("segments")))


def read_back(chats: DataFrame) -> DataFrame:
    """The turns (role, text) and the learnt texts of formatted chats."""
    text = F.array_join(F.transform("segments", lambda s: s["text"]), "")
    parts = F.filter(F.split("text", r"<\|im_end\|>\n"), lambda p: p != "")
    start = F.length(F.lit(START)) + 1

    def turn(part: Column) -> Column:
        role = F.substring_index(part, "\n", 1)
        return F.struct(F.url_decode(role.substr(start, F.length(role))).alias("role"),
                        _plain(part.substr(F.length(role) + 2, F.length(part))).alias("text"))

    learnt = F.transform(F.filter("segments", lambda s: s["loss_length"] > 0),
                         lambda s: _plain(s["text"].substr(s["loss_start"] + 1, s["loss_length"])))
    return (chats.withColumn("text", text)
            .select("conv_id", "text", F.transform(parts, turn).alias("turns"), learnt.alias("learnt")))


def formatted_chats(rows: DataFrame) -> DataFrame:
    """Format a chat table and sum up what can be read back from the result:
    per chat the number and digest of its turns, the length and digest of the
    text under the loss mask, and the formatted length.  An empty table gives
    no rows; further columns are ignored."""
    chats = read_back(render(fold_events(events_of_rows(rows))))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join("learnt", "")
    return chats.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length(learnt).cast("long").alias("loss_chars"), F.sha2(learnt, 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"))
