"""Column expressions over whole texts that several operators share."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates words: the space and tab to carriage return.
SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]++"
# Characters that clean prose rarely holds.
SYMBOL = "[#*$%&|<>]"


def whole(text: Column) -> Column:
    """The text, with null as the empty text."""
    return F.coalesce(text, F.lit(""))


def words(text: Column) -> Column:
    """The words of a text in order, repeats included."""
    return F.array_remove(F.split(whole(text), r"[\x20\x09-\x0D]"), "")


def word_count(text: Column) -> Column:
    return F.regexp_count(whole(text), F.lit(WORD)).cast("long")


def symbol_count(text: Column) -> Column:
    return F.regexp_count(whole(text), F.lit(SYMBOL)).cast("long")
