"""Timestamps given as text in several formats, with the reason where one can't be read."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

IMPOSSIBLE_DATE = "impossible date"
UNREADABLE = "unreadable"
MONTHS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


@dataclass(frozen=True)
class TextFormat:
    """A pattern, and which of its groups hold year, month, day, hour, minute, second and AM or PM."""

    pattern: str
    groups: tuple[int, ...]

    def part(self, text: Column, k: int) -> Column:
        return F.regexp_extract(text, self.pattern, self.groups[k])


FORMATS = (
    TextFormat(r"^(\d{4})-(\d{1,2})-(\d{1,2})[ T](\d{1,2}):(\d\d):(\d\d)$", (1, 2, 3, 4, 5, 6)),  # 2023-02-09 17:05:30
    TextFormat(r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d\d):(\d\d) ([AaPp][Mm])$", (3, 1, 2, 4, 5, 6, 7)),  # 02/09/2023 05:05:30 PM
    TextFormat(r"^(\d{1,2}) ([A-Za-z]{3}) (\d{4}) (\d{1,2}):(\d\d):(\d\d)$", (3, 2, 1, 4, 5, 6)),  # 9 Feb 2023 17:05:30
)


def read_timestamp(text: Column, formats: tuple[TextFormat, ...] = FORMATS) -> Column:
    """A struct of ``at``, the moment that ``text`` states as wall-clock time, and ``reason``.

    ``at`` is NULL where the text states no moment. ``reason`` then says whether the calendar
    lacks the day or the text is unreadable; it is NULL for a NULL text. No time zone is involved.
    """
    read = F.struct(F.lit(None).cast("timestamp_ntz").alias("at"),
                    F.when(text.isNotNull(), F.lit(UNREADABLE)).alias("reason"))
    for form in reversed(formats):
        number = lambda k: form.part(text, k).cast("int")
        month = F.coalesce(form.part(text, 1).try_cast("int"),
                           F.array_position(F.array(*map(F.lit, MONTHS)), F.lower(form.part(text, 1))).cast("int"))
        hour, known = number(3), number(3) < 24
        if len(form.groups) > 6:
            known = hour.between(1, 12)
            hour = hour % 12 + F.when(F.lower(form.part(text, 6)) == "pm", 12).otherwise(0)
        known &= (month > 0) & (number(4) < 60) & (number(5) < 60)
        day = F.try_make_timestamp_ntz(number(0), month, number(2), F.lit(0), F.lit(0), F.lit(0))
        at = F.try_make_timestamp_ntz(number(0), month, number(2), hour, number(4), number(5))
        found = F.struct(F.when(known, at).alias("at"),
                         F.when(~known, F.lit(UNREADABLE)).when(day.isNull(), F.lit(IMPOSSIBLE_DATE)).alias("reason"))
        read = F.when(F.coalesce(text.rlike(form.pattern), F.lit(False)), found).otherwise(read)
    return read
