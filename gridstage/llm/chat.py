"""Format conversations from the perspective of every participant.

A dialogue between several speakers trains a model once per speaker: that speaker's turns
become the assistant's, the others become users with a name, and only the assistant's words
carry loss. System turns stay what they are. Each turn of each perspective is one row, so a
conversation of any length is formatted without ever being gathered in one place; joined
in the order of ``turn`` and ``speaker``, the rows of a perspective are the dialogue.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridstage.llm.common import table

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def rotate_perspectives(turns: DataFrame, system: str = "system") -> DataFrame:
    """Render every turn once per participant of its conversation.

    ``turns`` has conv_id, turn, role (the speaker) and text; other columns are ignored.
    Returns conv_id, perspective, turn, speaker, role, rendered, train, loss_start and
    loss_end: the half-open range of characters of ``rendered`` that carries loss, which
    holds the assistant's words and the mark that ends its turn.

    Text that looks like a control mark is defused by doubling its bar. Null text is an
    empty turn. A null speaker is an unnamed user and no participant. A conversation without
    participants is rendered once, with a null perspective and no loss. Rows without a
    conv_id are a conversation of their own; repeated rows are repeated turns.
    """
    rows = turns.select(
        F.coalesce(F.concat(F.lit("c"), F.col("conv_id").cast("string")), F.lit("-")).alias("key"),
        "conv_id", "turn", F.col("role").alias("speaker"), "text",
    )
    speakers = (
        rows.where(F.col("speaker") != system)
        .groupBy("key").agg(F.array_sort(F.collect_set("speaker")).alias("speakers"))
    )
    views = rows.join(speakers, "key", "left").select("*", F.explode_outer("speakers").alias("perspective"))
    own = F.coalesce(F.col("speaker") == F.col("perspective"), F.lit(False))
    role = F.when(F.col("speaker") == system, system).when(own, "assistant").otherwise("user")
    defuse = lambda c: F.replace(F.coalesce(c, F.lit("")), F.lit("<|"), F.lit("<||"))
    # A name is one line, so that it cannot end the head of its turn.
    line = F.regexp_replace(defuse(F.col("speaker")), r"\s+", " ")
    name = F.when((role == "user") & F.col("speaker").isNotNull(), F.concat(F.lit(" name="), line))
    head = F.concat(F.lit(OPEN), role, F.coalesce(name, F.lit("")), F.lit("\n"))
    rendered = F.concat(head, defuse(F.col("text")), F.lit(CLOSE))
    return views.select(
        "conv_id", "perspective", "turn", "speaker", role.alias("role"), rendered.alias("rendered"), own.alias("train"),
        F.when(own, F.length(head)).alias("loss_start"),
        F.when(own, F.length(rendered) - 1).alias("loss_end"),
    )


def chat_perspectives_of(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation rendered from the perspective of each of its speakers."""
    return rotate_perspectives(table(spark, folder, "conversations"))
