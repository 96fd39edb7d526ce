"""Chat formatting: fold a conversation's event log into messages and render them.

An event is ``(conv_id, seq, kind, turn, role, text)``.  ``message`` opens a
message at its turn, ``delta`` appends to the newest message of its turn,
``edit`` replaces that message's text, and ``regenerate`` empties it so that
later deltas fill it anew.  Other kinds count as ``message``.

A rendered turn is ``<|start|>ROLE<|text|>TEXT<|end|>`` and a line break.  Inside
roles and texts a backslash is put into every ``<|``, so no text can open or
close a turn, and ``parse_turns`` gets back exactly what was said.

Everything is built-in Spark functions after one shuffle by conversation.  A
conversation becomes one row, so it has to fit in a task; many equal or busy
conversations spread over tasks.

Defined cases: null text and null role read as empty; events without a turn come
first; ties in turn and sequence are ordered by kind, role and text; a delta
without a message before it opens one; repeated rows are repeated messages; an
empty log gives no rows; columns other than the six are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, TEXT, END = "<|start|>", "<|text|>", "<|end|>\n"
RESETS = ("edit", "regenerate")


def escape(text: Column) -> Column:
    """Put a backslash after the ``<`` of every ``<|``, ``<\\|``, ``<\\\\|`` ..."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def as_events(turns: DataFrame) -> DataFrame:
    """A table of finished turns (conv_id, turn, role, text) as an event log."""
    return turns.select(
        "conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "turn", "role", "text"
    )


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages: conv_id, position (from 1), turn, role, text."""
    order = [F.asc_nulls_first(c) for c in ("turn", "seq", "kind", "role", "text")]
    log = Window.partitionBy("conv_id").orderBy(*order)
    opens = ~F.coalesce(F.col("kind"), F.lit("message")).isin("delta", *RESETS) | ~F.col(
        "turn"
    ).eqNullSafe(F.lag("turn").over(log))
    message = Window.partitionBy("conv_id", "position")
    events = (
        events.select("conv_id", "seq", "kind", "turn", "role", "text")
        .withColumn("opens", (opens | (F.row_number().over(log) == 1)).cast("int"))
        .withColumn("at", F.row_number().over(log))
        .withColumn("position", F.sum("opens").over(log))
        .withColumn("reset_at", F.max(F.when(F.col("kind").isin(*RESETS), F.col("at"))).over(message))
    )
    lasting = F.col("reset_at").isNull() | (F.col("at") >= F.col("reset_at"))
    said = F.when(lasting & ~F.col("kind").eqNullSafe("regenerate"), F.col("text"))
    parts = F.sort_array(F.collect_list(F.struct("at", F.coalesce(said, F.lit("")).alias("text"))))
    return events.groupBy("conv_id", "position").agg(
        F.first("turn").alias("turn"),
        F.coalesce(F.min(F.when(F.col("role").isNotNull(), F.struct("at", "role")))["role"], F.lit("")).alias("role"),
        F.array_join(parts["text"], "").alias("text"),
    )


def format_chats(events: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, and loss_spans, the code
    point ranges (start, length) of the texts that ``loss_role`` said."""
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(TEXT))
    so_far = Window.partitionBy("conv_id").orderBy("position")
    pieces = (
        fold_events(events)
        .withColumn("head", head)
        .withColumn("body", escape(F.col("text")))
        .withColumn("chars", F.length("head") + F.length("body").cast("long") + len(END))
        .withColumn("start", F.sum("chars").over(so_far) - len(END) - F.length("body"))
        .withColumn("piece", F.concat("head", "body", F.lit(END)))
    )
    span = F.struct("start", F.length("body").cast("long").alias("length"))
    return pieces.groupBy("conv_id").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("position", "piece")))["piece"], "").alias("formatted"),
        F.sort_array(F.collect_list(F.when(F.col("role") == loss_role, span))).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """The (role, text) pairs of a formatted conversation, in order."""
    turns = F.split(formatted, r"<\|end\|>\n")
    return F.transform(
        F.slice(turns, 1, F.size(turns) - 1),
        lambda turn: F.struct(
            unescape(F.substring_index(F.substring(turn, len(START) + 1, 2**31 - 1), TEXT, 1)).alias("role"),
            unescape(F.substring_index(turn, TEXT, -1)).alias("text"),
        ),
    )


def loss_text(formatted: Column, spans: Column) -> Column:
    """The text under the loss mask, as it was said."""
    said = F.transform(spans, lambda s: unescape(F.substring(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))
    return F.array_join(said, "")
