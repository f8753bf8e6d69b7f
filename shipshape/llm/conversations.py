"""Chat formatting that keeps only the longest snapshot of each conversation.

Chat logs often store a conversation again after every turn. A running hash of
the turns identifies every prefix of every conversation; a conversation whose
whole hash is a proper prefix of another one is dropped before rendering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def render_turn(role: Column, text: Column) -> Column:
    """One turn between chat markers. Markers inside the text are spaced out, so that none is forged."""
    safe = F.regexp_replace(F.coalesce(text, F.lit("")), r"<\|(im_start|im_end)\|>", "<| $1 |>")
    return F.concat(F.lit("<|im_start|>"), F.coalesce(role, F.lit("unknown")), F.lit("\n"), safe, F.lit("<|im_end|>\n"))


def format_chats(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Render every maximal conversation as one text.

    Returns the id under its own name, ``n_turns``, ``n_snapshots`` (logged
    conversations with exactly these turns; the smallest id stands for them)
    and ``chat``. Repeated rows count once; turns with the same number are
    ordered by role and text. Null roles are rendered as ``unknown``, null
    texts as empty, but they differ from that name and from empty texts when
    conversations are compared. Rows without an id are left out.
    """
    rows = (
        turns.select(
            F.col(id_col).alias("id"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text")
        )
        .where("id is not null")
        .distinct()
    )
    order = Window.partitionBy("id").orderBy("turn", "role", "text")
    rows = rows.withColumn("place", F.row_number().over(order)).withColumn(
        "n_turns", F.count("*").over(Window.partitionBy("id"))
    )
    # Each turn's hash covers its place, so the exclusive or of the turns so
    # far identifies the prefix; two hashes with own seeds give 128 bits.
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    content = ["place", F.isnull("role"), "role", F.isnull("text"), "text"]
    for name, seed in (("prefix_a", 1), ("prefix_b", 2)):
        rows = rows.withColumn(name, F.bit_xor(F.xxhash64(F.lit(seed), *content)).over(so_far))
    longer = rows.where("place < n_turns").select("prefix_a", "prefix_b", F.col("place").alias("n_turns")).distinct()
    maximal = (
        rows.where("place = n_turns")
        .groupBy("prefix_a", "prefix_b", "n_turns")
        .agg(F.min("id").alias("id"), F.count("*").alias("n_snapshots"))
        .join(longer, ["prefix_a", "prefix_b", "n_turns"], "left_anti")
        .select("id", "n_snapshots")
    )
    turn = F.struct("place", render_turn(F.col("role"), F.col("text")).alias("rendered"))
    return (
        rows.join(maximal, "id")
        .groupBy("id", "n_turns", "n_snapshots")
        .agg(F.array_join(F.transform(F.array_sort(F.collect_list(turn)), lambda t: t["rendered"]), "").alias("chat"))
        .select(F.col("id").alias(id_col), "n_turns", "n_snapshots", "chat")
    )
