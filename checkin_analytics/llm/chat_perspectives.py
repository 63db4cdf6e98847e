"""Chat training texts from the point of view of every participant, with DataFrame functions only.

For each participant of a conversation, the dialogue is rendered with that
participant as the assistant and everyone else as a named user; the spans to
train on cover what the participant says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from checkin_analytics.runtime import cut_lineage

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"


def _numbered(messages: DataFrame) -> DataFrame:
    """Messages with ``place``, their number in the conversation.

    All messages are sorted over all tasks, so a conversation of any length is
    never gathered in one. Its messages in each task are counted, and only
    these counts are added up by conversation.
    """
    order = [
        F.col("conversation"),
        F.col("turn").asc_nulls_last(),
        F.col("speaker").asc_nulls_last(),
        F.xxhash64("content"),
        F.col("tie"),
    ]
    ordered = (
        messages.withColumn("tie", F.monotonically_increasing_id())
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("conversation", "speaker", "content", F.monotonically_increasing_id().alias("row"))
    )
    ordered = cut_lineage(ordered).withColumn("task", F.shiftright("row", 33))
    earlier = Window.partitionBy("conversation").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    runs = ordered.groupBy("conversation", "task").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    runs = runs.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    placed = ordered.join(runs, ["conversation", "task"])
    return placed.select("conversation", "speaker", "content", (F.col("row") - F.col("first") + F.col("before")).alias("place"))


def _spans(said: Column) -> Column:
    """Start and end of each trained message in the text, from the messages' lengths."""
    state = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(done: Column, one: Column) -> Column:
        start = done["at"] + F.length(one["head"])
        end = start + F.length(one["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(one["trained"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(said, state, add, lambda done: done["spans"])


def perspectives(
    conversations: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
    part_messages: int | None = None,
) -> DataFrame:
    """Every conversation as seen by each participant.

    A text holds the whole dialogue. With ``part_messages``, a longer one comes
    in numbered parts of so many messages.

    Returns conv_id, participant, part (from 0), n_messages, text, and
    trained_spans: start and end, in characters, of the participant's messages
    with their end marks. System messages are kept for everyone and never
    trained on. Messages without a speaker come from a nameless user, who is no
    participant; a null text is an empty message; messages without a turn come
    last; those of one turn are ordered by speaker and text. Repeated rows are
    repeated messages. Rows without a conversation are left out, and an empty
    table gives no rows. Marks inside a message are broken up by a blank, so
    that no message can pose as another.
    """
    messages = conversations.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).alias("turn"),
        F.col(speaker).alias("speaker"),
        F.replace(F.coalesce(F.col(text), F.lit("")), F.lit("<|im_"), F.lit("<| im_")).alias("content"),
    ).where("conversation IS NOT NULL")
    numbered = _numbered(messages)
    participants = cut_lineage(
        messages.where(F.col("speaker") != SYSTEM).select("conversation", F.col("speaker").alias("participant")).distinct()
    )
    trained = F.col("speaker").eqNullSafe(F.col("participant"))
    role = (
        F.when(trained, "assistant")
        .when(F.col("speaker") == SYSTEM, SYSTEM)
        .when(F.col("speaker").isNull(), "user")
        .otherwise(F.concat(F.lit("user name="), "speaker"))
    )
    said = numbered.join(participants, "conversation").select(
        "conversation",
        "participant",
        (F.floor(F.col("place") / part_messages) if part_messages else F.lit(0).cast("long")).alias("part"),
        F.struct(
            "place",
            F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
            F.concat("content", F.lit(f"{END}\n")).alias("body"),
            trained.alias("trained"),
        ).alias("message"),
    )
    parts = said.groupBy("conversation", "participant", "part").agg(F.sort_array(F.collect_list("message")).alias("said"))
    return parts.select(
        F.col("conversation").alias("conv_id"),
        "participant",
        "part",
        F.size("said").alias("n_messages"),
        F.array_join(F.transform("said", lambda m: F.concat(m["head"], m["body"])), "").alias("text"),
        _spans(F.col("said")).alias("trained_spans"),
    )
