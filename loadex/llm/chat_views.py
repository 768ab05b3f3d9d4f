"""Chat transcripts seen by each participant, as training examples.

For every speaker of a conversation the dialogue is written with that speaker as the assistant and all others
as named users, and the speaker's own words are marked as what the model should learn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadex.sources.datasets import load

# Turns written together; a longer conversation gives several consecutive segments.
SEGMENT_TURNS = 256
INSTRUCTION_ROLES = ("system", "developer")
_MARKER = r"<\|(im_start|im_end)\|>"


def speaker_views(turns: DataFrame, segment_turns: int = SEGMENT_TURNS,
                  instruction_roles: tuple[str, ...] = INSTRUCTION_ROLES) -> DataFrame:
    """One row per conversation, segment and speaker.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; each role other than the instruction roles is a
    speaker. Returns ``conv_id``, ``segment``, ``speaker``, ``n_turns``, the rendered ``text``, and ``learn``, the
    character ranges (end exclusive) of the speaker's words with their end marker. A segment holds the turns
    numbered from ``segment * segment_turns``; the segments of a speaker in order make up the whole dialogue.

    Turns are ordered by number, then role and text; a null number comes first. Identical rows with a number
    are one turn and count once; without a number each row is a turn. A null text is empty. A turn without a role is written as a user without a name. Rows without ``conv_id``
    form one conversation. Turn markers inside a text lose their bars, so a text cannot forge a turn.
    """
    number = F.coalesce(F.floor(F.col("turn") / segment_turns), F.lit(0)).alias("segment")
    said = F.regexp_replace(F.coalesce("text", F.lit("")), _MARKER, "<$1>").alias("text")
    message, numbered = F.struct("turn", "role", said), F.col("turn").isNotNull()
    segments = (turns.groupBy("conv_id", number)
                .agg(F.concat(F.sort_array(F.collect_list(F.when(~numbered, message))),
                              F.sort_array(F.collect_set(F.when(numbered, message)))).alias("messages")))
    speakers = (turns.where(F.col("role").isNotNull() & ~F.col("role").isin(*instruction_roles))
                .select(F.col("conv_id").alias("_conv"), F.col("role").alias("speaker")).distinct())
    views = segments.join(speakers, F.col("conv_id").eqNullSafe(F.col("_conv"))).drop("_conv")

    def head(message: Column) -> Column:
        role = message["role"]
        name = F.regexp_replace(role, r"[^\p{L}\p{N}_.-]+", "_")
        label = (F.when(role == F.col("speaker"), "assistant").when(role.isin(*instruction_roles), role)
                 .when(role.isNull(), "user").otherwise(F.concat(F.lit("user name="), name)))
        return F.concat(F.lit("<|im_start|>"), label, F.lit("\n"))

    written = F.transform("messages", lambda m: F.struct(
        head(m).alias("head"), F.concat(m["text"], F.lit("<|im_end|>")).alias("body"),
        F.coalesce(m["role"] == F.col("speaker"), F.lit(False)).alias("own")))
    views = views.select("conv_id", "segment", "speaker", written.alias("_written"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("out"))

    def walk(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["head"])
        end = begin + F.length(part["body"])
        span = F.struct(begin.alias("start"), end.alias("end"))
        return F.struct((end + 1).alias("at"), F.when(part["own"], F.array_append(state["out"], span)).otherwise(state["out"]).alias("out"))

    return views.select(
        "conv_id", "segment", "speaker", F.size("_written").alias("n_turns"),
        F.array_join(F.transform("_written", lambda p: F.concat(p["head"], p["body"], F.lit("\n"))), "").alias("text"),
        F.aggregate("_written", start, walk, lambda state: state["out"]).alias("learn"))


def conversation_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation from the view of each of its speakers."""
    return speaker_views(load(spark, data_dir, "conversations"))
