"""Dialogues as training text, once from the view of every participant.

In a view, one speaker is the assistant and all others are named users; only
the assistant's words are trained on.  Every turn stays a row of its own, so a
dialogue of any length is formatted in parallel; its text is that of its turns
in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from propensa.llm.storage import saved

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
SYSTEM = "system"
NOBODY = "unknown"


def plain(text: Column) -> Column:
    """The text without marks that would open or close a turn.  Where taking
    one out would join the parts of another, that one is broken by a space."""
    text = F.coalesce(text, F.lit(""))
    without = F.replace(F.replace(text, F.lit(OPEN), F.lit("")), F.lit(CLOSE), F.lit(""))
    return F.replace(without, F.lit("<|"), F.lit("< |"))


def views(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role", text: str = "text") -> DataFrame:
    """A row for every turn in the view of every participant of its dialogue.

    Columns: the conversation, ``view`` (the participant that is the
    assistant), the turn, ``role`` (system, user or assistant), ``name`` (null
    but for users), ``text`` (the formatted turn) and ``train_from`` and
    ``train_to``, the first character to train on and the one after the last;
    both are 0 where the turn is not trained on.

    System turns belong to no participant and are kept in all views.  A turn
    without speaker is said by a user named "unknown", who has no view; a null
    text is empty; repeated rows are repeated turns.  Dialogues in which nobody
    speaks have no view."""
    said = turns.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.col(speaker).alias("speaker"), plain(F.col(text)).alias("said")
    )
    # Written out, so that the turns of a very long dialogue can be split in the join.
    participants = saved(
        said.where(F.col("speaker").isNotNull() & (F.col("speaker") != SYSTEM)).select(F.col("conversation").alias("of"), F.col("speaker").alias("view")).distinct()
    )
    rows = said.join(participants, F.col("conversation").eqNullSafe(F.col("of")))
    role = F.when(F.col("speaker") == SYSTEM, SYSTEM).when(F.col("speaker") == F.col("view"), "assistant").otherwise("user")
    name = F.when(F.col("role") == "user", F.coalesce("speaker", F.lit(NOBODY)))
    one_line = F.regexp_replace(plain(F.col("name")), r"\s+", " ")
    named = F.when(F.col("name").isNotNull(), F.concat(F.lit(" name="), one_line)).otherwise("")
    head = F.concat(F.lit(OPEN), "role", named, F.lit("\n"))
    trained = F.col("role") == "assistant"
    end = F.length("head") + F.length("said") + len(CLOSE)
    return (
        rows.withColumn("role", role).withColumn("name", name).withColumn("head", head)
        .select(
            F.col("conversation").alias(conversation),
            "view",
            F.col("turn").alias(turn),
            "role",
            "name",
            F.concat("head", "said", F.lit(CLOSE + "\n")).alias("text"),
            F.when(trained, F.length("head")).otherwise(0).alias("train_from"),
            F.when(trained, end).otherwise(0).alias("train_to"),
        )
    )
