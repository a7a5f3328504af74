"""Chat training data from dialogues, seen in turn by each speaker.

Every participant of a dialogue gets a rendering of it in which that participant is the
assistant and the others are named users. Only the assistant's own messages are trained on.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripml.llm.tables import read_table

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def rotated_dialogues(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn",
                      speaker_col: str = "role", text_col: str = "text",
                      instructions: tuple[str, ...] = ("system",)) -> DataFrame:
    """One row per message and perspective; a dialogue is its rows in order of turn.

    Returns ``conversation_col, perspective, turn_col, role, name, rendered, train_start,
    train_end``. ``rendered`` is the message in its chat template, and the part to train on lies
    between the two offsets in code points, which are equal where nothing is. Messages of the
    speakers in ``instructions`` are system messages for everyone and have no perspective.

    A NULL speaker is a participant called ``unknown``; a NULL text is empty. Template marks
    within a text are broken by a space, so that no message can end itself or begin another. A dialogue without participants has no
    rows. Nothing gathers a whole dialogue in one place, so its length does not matter."""
    def safe(column):
        return F.regexp_replace(F.coalesce(column.cast("string"), F.lit("")), r"<\|(?=im_(start|end)\|>)", "< |")

    messages = turns.select(F.col(conversation_col).alias("conversation"), F.col(turn_col).alias("turn"),
                            F.coalesce(F.col(speaker_col), F.lit("unknown")).alias("speaker"), safe(F.col(text_col)).alias("text"))
    speakers = (messages.where(~F.col("speaker").isin(*instructions))
                .select(F.col("conversation").alias("of"), F.col("speaker").alias("perspective")).distinct())
    own = F.col("speaker") == F.col("perspective")
    role = F.when(F.col("speaker").isin(*instructions), "system").when(own, "assistant").otherwise("user")
    name = F.when(role == "user", F.regexp_replace(safe(F.col("speaker")), r"\s+", "_"))
    head = F.concat(F.lit(OPEN), role, F.coalesce(F.concat(F.lit(" name="), name), F.lit("")), F.lit("\n"))
    end = F.length(head) + F.length("text") + len(CLOSE)
    return messages.join(speakers, F.col("conversation").eqNullSafe(F.col("of"))).select(
        F.col("conversation").alias(conversation_col), "perspective", F.col("turn").alias(turn_col), role.alias("role"),
        name.alias("name"), F.concat(head, "text", F.lit(CLOSE + "\n")).alias("rendered"),
        F.when(own, F.length(head)).otherwise(end).alias("train_start"), end.alias("train_end"))


def conversation_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation, rendered once for each of its speakers."""
    return rotated_dialogues(read_table(spark, tables_dir, "conversations"))
