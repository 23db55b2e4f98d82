"""Chat transcripts from logs that hold a conversation once per turn.

Services often log the whole conversation so far with every turn, so one
conversation appears as a chain of growing snapshots. Each turn gets the hash of
all turns up to it. A conversation whose last such hash also occurs within a
longer one is a snapshot of it, and an anti-join drops it. Only the turns of
conversations that stay are brought together and rendered.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwell.llm.joins import splittable

START, END = "<|im_start|>", "<|im_end|>"


HASHES = ["hash", "second"]


def _hash(*columns: str | Column, seed: int = 0) -> Column:
    """A hash that tells null from every value."""
    return F.xxhash64(F.lit(seed), *[part for c in columns for part in (F.isnull(c), c)])


def prefixes(turns: DataFrame) -> DataFrame:
    """Every turn with its ``place`` in its conversation and the 128-bit hash of all turns up to it, in two parts.

    A turn's own hash covers its place, role and text, and those of a beginning
    are combined by exclusive or as the turns pass by, so a long conversation is
    never held as a whole. Repeated rows count once. Turns without a number come
    first, in the order of their role and text. A turn without a conv_id is a
    conversation of its own, told from others by ``lone``.
    """
    logged = turns.select("conv_id", "turn", "role", "text").distinct().withColumn(
        "lone", F.when(F.col("conv_id").isNull(), _hash("turn", "role", "text")))
    talk = Window.partitionBy("conv_id", "lone")
    so_far = talk.orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = logged.withColumns({"place": F.row_number().over(so_far), "n_turns": F.count("*").over(talk).cast("int")})
    return placed.withColumns({name: F.bit_xor(_hash("place", "role", "text", seed=k)).over(so_far)
                               for k, name in enumerate(HASHES)}).drop("turn")


def collapse_snapshots(turns: DataFrame) -> DataFrame:
    """The conversations that are no beginning of a longer one, rendered for training.

    Returns conv_id, n_turns, n_snapshots (conversations that ended with the same
    hash, this one included) and ``chat``. Of equal conversations the one with the
    smallest conv_id stays. Each row without a conv_id is a conversation of one
    turn. Null roles are rendered as "unknown" and null texts as empty. An empty
    table gives an empty table.
    """
    said = prefixes(turns).checkpoint()
    # both sides are combined before they are shuffled: a conversation or a beginning that most share is one row
    ends = said.where("place = n_turns").groupBy("n_turns", *HASHES).agg(
        F.min("conv_id").alias("keep_id"), F.min("lone").alias("lone"), F.count("*").alias("n_snapshots"))
    passed = said.where("place < n_turns").select(F.col("place").alias("n_turns"), *HASHES).distinct()
    kept = ends.join(passed, ["n_turns", *HASHES], "left_anti")
    kept = splittable(kept.select("keep_id", F.when(F.col("keep_id").isNull(), F.col("lone")).alias("keep_lone"), "n_snapshots"))
    line = F.concat(F.lit(START), F.coalesce("role", F.lit("unknown")), F.lit("\n"), F.coalesce("text", F.lit("")), F.lit(END))
    lines = said.join(kept, said["conv_id"].eqNullSafe(kept["keep_id"]) & said["lone"].eqNullSafe(kept["keep_lone"])).select(
        "conv_id", "lone", "n_turns", "n_snapshots", F.struct("place", line.alias("line")).alias("line"))
    return lines.groupBy("conv_id", "lone", "n_turns", "n_snapshots").agg(
        F.array_join(F.sort_array(F.collect_list("line"))["line"], "\n").alias("chat")).drop("lone")
