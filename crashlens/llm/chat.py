"""Chat transcripts rebuilt from event logs and rendered for training.

A log row is one event of a message: ``start`` opens it and names the role, ``delta`` appends
streamed text, ``edit`` replaces the text so far, ``regenerate`` discards it. The order of a
conversation is its sequence number. Folding the events gives the final messages; a template then
marks the turns, and a loss mask marks what the assistant said.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, MESSAGE, END = "<|start|>", "<|message|>", "<|end|>"

# The openings of control strings in common chat formats: <|...|>, <s>, </s>, [INST], [/INST].
# One backslash more after the bracket makes them plain text; one less brings them back.
_ESCAPE = (r"([<\[])(\\*)(?=[|/sI])", r"$1\\$2")
_UNESCAPE = (r"([<\[])\\(\\*)(?=[|/sI])", r"$1$2")


def escaped(text: Column) -> Column:
    """``text`` in which no control string is left."""
    return F.regexp_replace(text, *_ESCAPE)


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, *_UNESCAPE)


def final_messages(events: DataFrame) -> DataFrame:
    """The messages that a log of events leaves: ``conv_id, message, role, text``.

    ``events`` has ``conv_id, seq, message, kind, role, text``. An event that was delivered twice
    counts once. A message without a ``start`` has an empty role; NULL text is empty. Events are
    gathered per message, so a long conversation is never held by one task at this step.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role"))
    logs = events.groupBy("conv_id", "message").agg(F.array_sort(F.collect_set(event)).alias("log"))
    restart = F.array_max(
        F.transform(F.filter("log", lambda e: e.kind.isin("edit", "regenerate")), lambda e: e.seq)
    )
    live = F.filter("log", lambda e: e.kind.isin("delta", "edit") & (F.col("restart").isNull() | (e.seq >= F.col("restart"))))
    opened = F.filter("log", lambda e: e.kind == "start")
    return logs.withColumn("restart", restart).select(
        "conv_id",
        "message",
        F.coalesce(F.try_element_at(opened, F.lit(-1)).role, F.lit("")).alias("role"),
        F.array_join(F.transform(live, lambda e: e.text), "").alias("text"),
    )


def render(messages: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, formatted, loss_spans``.

    ``loss_spans`` holds ``(start, size)`` in UTF-8 bytes of ``formatted``, one for each message
    of ``loss_role`` in order. Turns stand in the order of ``message``.
    """
    head = F.concat(F.lit(START), escaped(F.col("role")), F.lit(MESSAGE))
    body = escaped(F.col("text"))
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    turns = (
        messages.select("conv_id", "message", "role", head.alias("head"), body.alias("body"))
        .withColumn("turn", F.concat("head", "body", F.lit(END)))
        .withColumn("at", F.coalesce(F.sum(F.octet_length("turn")).over(before), F.lit(0)))
    )
    span = F.struct((F.col("at") + F.octet_length("head")).alias("start"), F.octet_length("body").cast("long").alias("size"))
    return turns.groupBy("conv_id").agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("message", "turn"))), lambda t: t.turn), ""
        ).alias("formatted"),
        F.array_sort(F.collect_list(F.when(F.col("role") == loss_role, span))).alias("loss_spans"),
    )


def turns_of(formatted: Column) -> Column:
    """The turns of a rendered conversation as ``array<struct<role, text>>``."""
    pieces = F.filter(F.split(formatted, r"<\|end\|>"), lambda p: p.startswith(START))
    return F.transform(
        pieces,
        lambda p: F.struct(
            unescaped(F.substring_index(F.substring(p, len(START) + 1, 2**31 - 1), MESSAGE, 1)).alias("role"),
            unescaped(F.substring_index(p, MESSAGE, -1)).alias("text"),
        ),
    )


def loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, as it was said, with nothing between the messages."""
    data = formatted.cast("binary")
    return F.array_join(
        F.transform(
            loss_spans,
            lambda s: unescaped(F.substring(data, (s.start + 1).cast("int"), s["size"].cast("int")).cast("string")),
        ),
        "",
    )


def transcript_digests(rendered: DataFrame) -> DataFrame:
    """What a reader of the rendered text gets back, as counts and digests per conversation."""
    turns = turns_of(F.col("formatted"))
    read = rendered.select(
        "conv_id", "formatted", turns.alias("turns"), loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")
    )
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
