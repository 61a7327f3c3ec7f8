"""Chat transcripts from event logs, rendered for training.

A log holds what a chat service emitted: a message that begins, pieces of text
streamed into it, edits that replace its text and regenerations that begin it
anew. The log is folded into final messages, and these into one text per
conversation with a loss mask over what the assistant said.

The template writes a turn as ``<turn ROLE>TEXT</turn>`` and a line end. A text
stays as it is, code and markup included, but for what looks like a marker: there
a backslash follows the ``<``, one more than the text itself has. So no text can
contain a marker and every text can be read back. In roles, the backslash becomes
``\\b``, ``<`` becomes ``\\l`` and ``>`` becomes ``\\g``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Kinds of events. Each but a delta replaces the message's text so far.
MESSAGE, DELTA, EDIT, REGENERATE = "message", "delta", "edit", "regenerate"
OPEN, CLOSE, END = "<turn ", ">", "</turn>\n"
ROLE_ESCAPES = (("\\", "\\b"), ("<", "\\l"), (">", "\\g"))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def escape_role(role: Column) -> Column:
    for plain, written in ROLE_ESCAPES:
        role = F.replace(role, F.lit(plain), F.lit(written))
    return role


def unescape_role(role: Column) -> Column:
    for plain, written in reversed(ROLE_ESCAPES):
        role = F.replace(role, F.lit(written), F.lit(plain))
    return role


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of an event log.

    ``events`` has ``conv_id``, ``seq`` (order within a conversation),
    ``message`` (number of the message in its conversation), ``kind``, ``role``
    and ``text``. Returns ``conv_id``, ``message``, ``role`` and ``text``: what
    the last edit, regeneration or beginning left, with the pieces streamed
    since then. Null texts are empty; the role is that of the last event that
    names one, or empty. Deltas before any beginning count; events of an
    unknown kind don't. An event delivered twice, with the same ``seq``, counts
    once. A message is folded on its own, so a long conversation is spread over
    many tasks.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")
    known = events.where(F.col("kind").isin(MESSAGE, DELTA, EDIT, REGENERATE))
    begins = F.max(F.when(F.col("kind") != DELTA, F.col("seq")))
    last = F.coalesce(F.col("begins"), F.lit(-(2**63)))
    log = F.array_sort(F.array_distinct(F.filter("log", lambda e: e["seq"] >= last)))
    return (
        known.groupBy("conv_id", "message")
        .agg(
            begins.alias("begins"),
            F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq"))).alias("role"),
            F.collect_list(event).alias("log"),
        )
        .select(
            "conv_id",
            "message",
            F.coalesce("role", F.lit("")).alias("role"),
            F.array_join(F.transform(log, lambda e: e["text"]), "").alias("text"),
        )
    )


def render(messages: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One formatted text per conversation, with its loss mask.

    Returns ``conv_id`` and ``segments``: pieces of the formatted text in order,
    each with ``loss``, true where a model is to learn from it. Joined, they
    are the formatted text. A rendered conversation is a single value, so it
    has to fit into a task's memory.
    """
    turn = F.struct("message", "role", "text")
    pieces = F.flatten(
        F.transform(
            F.array_sort(F.collect_list(turn)),
            lambda t: F.array(
                F.struct(F.concat(F.lit(OPEN), escape_role(t["role"]), F.lit(CLOSE)).alias("text"), F.lit(False).alias("loss")),
                F.struct(escape(t["text"]).alias("text"), (t["role"] == loss_role).alias("loss")),
                F.struct(F.lit(END).alias("text"), F.lit(False).alias("loss")),
            ),
        )
    )
    return messages.groupBy("conv_id").agg(pieces.alias("segments"))


def formatted(segments: Column) -> Column:
    """The formatted text of a conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def parse(text: Column) -> Column:
    """Read the turns back from a formatted text: an array of ``role`` and ``text``."""
    turns = F.filter(F.split(text, END), lambda t: t != "")
    return F.transform(
        turns,
        lambda t: F.struct(
            unescape_role(F.substring(t, F.lit(len(OPEN) + 1), F.locate(CLOSE, t) - len(OPEN) - 1)).alias("role"),
            unescape(F.substring(t, F.locate(CLOSE, t) + 1, F.length(t))).alias("text"),
        ),
    )


def transcripts(events: DataFrame) -> DataFrame:
    """Fold an event log and render its conversations; see ``fold_events`` and ``render``."""
    return render(fold_events(events))


def transcript_digests(events: DataFrame) -> DataFrame:
    """Check sums of rendered conversations, read back from the formatted text.

    ``turns_sha256`` covers role, line end, text and line end of each turn;
    ``loss_sha256`` the text under the loss mask.
    """
    read_back = transcripts(events).select(
        "conv_id", formatted(F.col("segments")).alias("formatted"), loss_text(F.col("segments")).alias("loss")
    ).withColumn("turns", parse(F.col("formatted")))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(listed, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
