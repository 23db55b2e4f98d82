"""Exact duplicates by recipes of content-defined chunks.

A text is cut where its own content says so, hence equal texts are cut alike
wherever they stand. Each chunk is replaced by its SHA-256 digest, an identifier
that only equal chunks share, and a document becomes the ordered list of its
identifiers: its recipe. Grouping compares recipes, a tenth of the text or less,
so long documents are read once where they lie and are never moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwell.llm.joins import keep_chosen, splittable
from orderwell.llm.text import SPACE, whole

# A chunk ends after a sentence end that follows one of these letters, which
# makes chunks of a few hundred characters in most prose.
CUT = r"(?<=[dglmnsy][.!?] )"


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null is the empty text."""
    return F.regexp_replace(whole(text), SPACE, " ")


def recipe(text: Column) -> Column:
    """Ordered identifiers of the chunks of a normalised text."""
    return F.transform(F.split(text, CUT), lambda chunk: F.unhex(F.sha2(chunk, 256)))


def find_copies(docs: DataFrame) -> DataFrame:
    """Every document with the document that stays for its text.

    Returns doc_id, keep_id, group_size, kept and text_sha256. Of equal texts
    the row with the smallest doc_id stays, a null doc_id counting as largest;
    of rows that repeat that doc_id, exactly one stays. Null texts are equal to
    empty ones. An empty table gives an empty table.
    """
    text = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    # stored once: the grouping and the join below must see the same row numbers
    slim = text.select("doc_id", recipe(F.col("text")).alias("recipe"), F.sha2("text", 256).alias("text_sha256"),
                       F.monotonically_increasing_id().alias("row")).checkpoint()
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    groups = slim.groupBy(F.col("recipe").alias("same")).agg(first.alias("keep"), F.count("*").alias("group_size"))
    groups = splittable(groups)
    return slim.join(groups, slim["recipe"] == groups["same"]).select(
        "doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents that :func:`find_copies` keeps, with the columns of ``docs``.

    Only the identities of dropped documents are joined to the texts; while they
    are few they are sent to the texts, which then need not move.
    """
    verdict = find_copies(docs).select("doc_id", "text_sha256", "kept")
    return keep_chosen(docs, F.sha2(normalised(F.col("text")), 256), verdict)
