"""Conversations rendered once for every participant.

In each rendering one participant is the assistant, whose turns are to be learned; all others
are users under their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetscope.llm.common import table
from fleetscope.operators.counting import numbered

#: Turns in a part of a rendering. Conversations are seldom longer; those that are come in several parts.
PART = 256

# Marks of the chat format.
BEGIN, END = "<|im_start|>", "<|im_end|>\n"


def harmless(text: Column) -> Column:
    """``text`` with a backslash in anything that would read as a mark of the format."""
    return F.replace(text, F.lit("<|im_"), F.lit("<\\|im_"))


def perspectives(turns: DataFrame) -> DataFrame:
    """Render ``turns (conv_id, turn, role, text)`` from the view of each participant.

    Returns one row per conversation, ``speaker`` and part of 256 turns: ``part`` (from 0),
    ``before`` (turns in earlier parts), ``turns``, the rendered ``text``, and ``learned``, the
    spans of its characters ``(begin, end)`` that the speaker wrote, end marks included. The
    texts of all parts, one after the other, are the whole dialogue; ``context`` repeats, for
    parts after the first, the system turns with which the dialogue began (those of its first part).

    Roles are the participants' names; ``system`` takes no part, and its turns stay system turns,
    so a conversation of system turns alone has no rendering. Marks of the format in names and
    texts are made harmless, and line breaks in names become spaces. A null role is the
    participant ``unknown``, a null text is empty, and null turn numbers come first. Turns that
    are equal in every column count once; others of one number follow each other by role and
    text. An empty table gives no rendering. Other columns are not read.
    """
    said = turns.select(
        F.struct("conv_id").alias("conversation"),
        "turn",
        F.translate(harmless(F.coalesce("role", F.lit("unknown"))), "\r\n", "  ").alias("role"),
        harmless(F.coalesce("text", F.lit(""))).alias("text"),
    ).distinct()
    parts = (
        numbered(said, ["conversation"], ["turn", "role", "text"])
        .groupBy("conversation", F.floor((F.col("n") - 1) / PART).cast("int").alias("part"))
        .agg(F.sort_array(F.collect_list(F.struct("n", "role", "text"))).alias("said"))
    )
    speakers = said.where("role != 'system'").select(F.col("conversation").alias("of"), F.col("role").alias("speaker")).distinct()
    opening = F.transform(F.filter("said", lambda t: t["role"] == "system"), lambda t: F.concat(F.lit(f"{BEGIN}system\n"), t["text"], F.lit(END)))
    openings = parts.where("part = 0").select(F.col("conversation").alias("opened"), F.array_join(opening, "").alias("opening"))
    # Only conversations of several parts need their opening again.
    longer = parts.where("part = 1").select(F.col("conversation").alias("longer"))
    openings = openings.join(longer, F.col("opened") == F.col("longer"), "left_semi")

    def head(turn):
        role = turn["role"]
        name = F.when(role == "system", role).when(role == F.col("speaker"), "assistant").otherwise(F.concat(F.lit("user name="), role))
        return F.concat(F.lit(BEGIN), name, F.lit("\n"))

    pieces = F.transform(
        "said", lambda t: F.struct(head(t).alias("head"), F.concat(t["text"], F.lit(END)).alias("body"), (t["role"] == F.col("speaker")).alias("own"))
    )
    none = F.array().cast("array<struct<begin:int,end:int>>")

    def further(sofar, piece):
        begin = sofar["length"] + F.length(piece["head"])
        end = begin + F.length(piece["body"])
        span = F.array(F.struct(begin.alias("begin"), end.alias("end")))
        return F.struct(end.alias("length"), F.when(piece["own"], F.concat(sofar["spans"], span)).otherwise(sofar["spans"]).alias("spans"))

    return (
        parts.join(speakers, F.col("conversation") == F.col("of"))
        .join(openings, (F.col("conversation") == F.col("opened")) & (F.col("part") > 0), "left")
        .withColumn("pieces", pieces)
        .select(
            "conversation.conv_id",
            "speaker",
            "part",
            (F.col("part") * F.lit(PART)).alias("before"),
            F.size("said").alias("turns"),
            F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
            F.aggregate("pieces", F.struct(F.lit(0).alias("length"), none.alias("spans")), further, lambda s: s["spans"]).alias("learned"),
            F.coalesce("opening", F.lit("")).alias("context"),
        )
    )


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as training text, once for each participant."""
    return perspectives(table(spark, folder, "conversations"))
