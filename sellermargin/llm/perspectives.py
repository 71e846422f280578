"""Turn each conversation into training dialogues, one from every participant's view.

For each speaker the dialogue is rendered with that speaker as the assistant and all others as
users under their own names. The spans to train on are the speaker's own turns.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellermargin.llm.tables import read

#: Turn numbers that one rendered part covers; longer conversations continue in further parts.
PART_TURNS = 512
#: Speakers whose turns are instructions to all, not a view to take.
NARRATORS = ("system",)


def render(turns: list[tuple[str | None, str | None]], speaker: str) -> tuple[str, list[tuple[int, int]]]:
    """The dialogue as `speaker` sees it, and the character spans to learn (text and end mark)."""
    text, spans, at = [], [], 0
    for role, said in turns:
        own = role == speaker
        name = role or "unknown"
        head = "assistant" if own else name if name in NARRATORS else f"user name={name}"
        opening, body = f"<|im_start|>{head}\n", f"{said or ''}<|im_end|>"
        if own:
            spans.append((at + len(opening), at + len(opening) + len(body)))
        text += [opening, body, "\n"]
        at += len(opening) + len(body) + 1
    return "".join(text), spans


def rotate_perspectives(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """Render every conversation of `turns` (conv_id, turn, role, text) once for each speaker.

    Returns conv_id, speaker, part, n_turns, text and train_spans (start, end) in characters of
    text. Turns go by number, those without a number at the end of the first part, equal numbers by role and text; a
    row that repeats in full counts once. A NULL role speaks as "unknown" and has no view of
    its own; a NULL text is an empty turn. A conversation with only narrators has no view. A
    conversation of more than `part_turns` turn numbers continues in further parts, so no task
    ever holds a conversation without bound; every speaker of the conversation has a row for each
    part, without train_spans where they are silent. Rows without conv_id belong to no conversation and are left out.
    """
    rows = turns.select("conv_id", "turn", "role", "text").where("conv_id is not null").distinct()
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)).cast("long")
    order = F.struct(F.isnull("turn").alias("last"), "turn", "role", "text")
    dialogues = (
        rows.groupBy("conv_id", part.alias("part")).agg(F.array_sort(F.collect_list(order)).alias("turns"))
        .select("conv_id", "part", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"))
    )
    speakers = rows.where(F.col("role").isNotNull() & ~F.col("role").isin(*NARRATORS)).select("conv_id", F.col("role").alias("speaker")).distinct()
    # Only the numbers of the parts meet the speakers here, so a long conversation's texts stay spread.
    asked = rows.select("conv_id", part.alias("part")).distinct().join(speakers, "conv_id")
    dialogues = dialogues.join(asked, ["conv_id", "part"]).select("conv_id", "part", "speaker", "roles", "texts")

    def views(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for conv, number, speaker, roles, texts in batch.itertuples(index=False):
                text, spans = render(list(zip(roles, texts, strict=True)), speaker)
                spans = [{"start": a, "end": b} for a, b in spans]
                out.append((conv, speaker, number, len(roles), text, spans))
            yield pd.DataFrame(out, columns=["conv_id", "speaker", "part", "n_turns", "text", "train_spans"])

    kind = rows.schema["conv_id"].dataType.simpleString()
    return dialogues.mapInPandas(
        views,
        f"conv_id {kind}, speaker string, part long, n_turns int, text string, "
        "train_spans array<struct<start: int, end: int>>",
    )


def conversation_perspectives(spark: SparkSession, tables: str) -> DataFrame:
    """All conversations from the view of each of their speakers, with training spans."""
    return rotate_perspectives(read(spark, tables, "conversations"))
