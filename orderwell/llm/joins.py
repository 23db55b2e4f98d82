"""Joins of large tables with lists that are usually short, and with hot keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows of a list of ids, hashes or names that are sent to every task at most.
MAX_SENT = 200_000


def splittable(grouped: DataFrame) -> DataFrame:
    """A grouped table, ready for a join with a table in which some keys are very common.

    Spark would reuse the grouping's partitions for the join and could then not
    split the partition of a common key. With a shuffle of its own on each side
    adaptive execution splits it.
    """
    return grouped.hint("rebalance")


def short_list(rows: DataFrame, most: int = MAX_SENT) -> DataFrame:
    """A list to join with whole documents: sent to every task if it is short.

    The list is stored and counted first. A longer one is joined by shuffling.
    """
    stored = rows.checkpoint()
    return F.broadcast(stored) if stored.count() <= most else splittable(stored)


def keep_chosen(docs: DataFrame, digest: Column, verdicts: DataFrame) -> DataFrame:
    """The documents that ``verdicts`` keeps, one row of each, with the columns of ``docs``.

    ``verdicts`` has a row for each document: its doc_id, its text's ``digest``
    and whether it is kept. Both columns together identify a document, also
    without a doc_id.
    """
    by_id, by_text, kept = verdicts.columns
    listed = short_list(verdicts.groupBy(F.col(by_id).alias("gone_id"), F.col(by_text).alias("gone_text"))
                        .agg(F.max(kept).alias("kept"), F.count("*").alias("rows"))
                        .where(~F.col("kept") | (F.col("rows") > 1)))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col("doc_id").alias("id"), digest.alias("digest"))
    same = rows["id"].eqNullSafe(listed["gone_id"]) & (rows["digest"] == listed["gone_text"])
    unique = rows.join(listed, same, "left_anti")
    repeated = listed.where("kept")
    if not repeated.isEmpty():  # rows that repeat a document that stays
        unique = unique.unionByName(rows.join(repeated, same, "left_semi").dropDuplicates(["id", "digest"]))
    return unique.select("doc.*")
