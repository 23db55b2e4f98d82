"""Phrases whose words occur together more often than apart, per language.

Every word is counted once, with the words that follow it in its piece of text:
one longest window per word, padded where the piece ends. A phrase is the start
of exactly the windows that begin where it occurs, so the counts of all shorter
phrases are sums over the counted windows.

Windows far outnumber the phrases that are left of them. Tasks therefore combine
equal windows first and send all that begin with the same word as one row.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwell.llm.joins import splittable
from orderwell.llm.token_counts import frequent_words

# Ends of pieces: punctuation and line ends that no phrase crosses. The mark for them
# is a byte that UTF-8 never holds. What is left of white space separates words.
MARK = b"\xff"
LOWERED = bytes.maketrans(ascii_uppercase.encode() + b".,;:!?\n\x0b\x0c\r", ascii_lowercase.encode() + MARK * 10)
LONGEST = 3
LEAST_COUNT = 10
TOP = 2000
# A phrase is left out if a longer one makes up this share of its occurrences.
COVERED_PERCENT = 50
# Equal windows are combined within about so many bytes of text, and so many words at most.
BLOCK, RUN = 8 << 20, 2_000_000
# The windows of so many very frequent first words are dealt over so many tasks.
HOT_WORDS, PARTS = 1000, 64

COLLOCATIONS_SQL = r"""
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang,
         unnest(regexp_split_to_array(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents),
w AS (SELECT lang, list_filter(regexp_split_to_array(piece, '[ \t]'), lambda x: x <> '') AS ws FROM pieces),
p AS (SELECT lang, ws, unnest(range(1, len(ws) + 1)) AS i FROM w),
f1 AS (SELECT lang, ws[i] AS phrase, count(*) AS f FROM p GROUP BY ALL),
f2 AS (SELECT lang, ws[i] || ' ' || ws[i + 1] AS phrase, count(*) AS f FROM p WHERE i + 1 <= len(ws) GROUP BY ALL),
f3 AS (SELECT lang, ws[i] || ' ' || ws[i + 1] || ' ' || ws[i + 2] AS phrase, count(*) AS f
       FROM p WHERE i + 2 <= len(ws) GROUP BY ALL),
f AS (FROM f1 UNION ALL FROM f2 UNION ALL FROM f3),
totals AS (SELECT lang, sum(f) AS n FROM f1 GROUP BY lang),
c AS (SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS ws FROM (FROM f2 UNION ALL FROM f3) WHERE f >= 10),
cut AS (SELECT c.*, k, x.f AS l, y.f AS r,
               CAST((1000000::HUGEINT * a * a) // (x.f::HUGEINT * y.f) AS BIGINT) AS score
        FROM c, range(1, 3) AS t(k), f AS x, f AS y
        WHERE k < len(ws) AND x.lang = c.lang AND y.lang = c.lang
          AND x.phrase = array_to_string(ws[:k], ' ') AND y.phrase = array_to_string(ws[k + 1:], ' ')),
best AS (SELECT * FROM cut QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, k) = 1),
longer AS (SELECT lang, array_to_string(ws[s:s + 1], ' ') AS phrase, max(a) AS f
           FROM c, range(1, 3) AS t(s) WHERE len(ws) = 3 GROUP BY ALL)
SELECT best.lang, row_number() OVER (PARTITION BY best.lang ORDER BY score DESC, a DESC, encode(best.phrase)) AS rank,
       best.phrase, a, l, r, CAST(n AS BIGINT) AS n, score
FROM best JOIN totals USING (lang) LEFT JOIN longer ON longer.lang = best.lang AND longer.phrase = best.phrase
WHERE coalesce(100 * longer.f < 50 * a, true)
QUALIFY rank <= 2000
"""


def word_runs(texts: Iterator[str], longest: int) -> Iterator[tuple[list[bytes], int]]:
    """Words of joined texts with marks at the ends of pieces, and at how many of them windows begin.

    The words after those only fill the last windows. A run is bounded, also for a very long text.
    """
    held, size = [], 0
    for text in texts:
        held.append(text.encode().translate(LOWERED))
        size += len(held[-1])
        if size > BLOCK:
            yield from _cut(held, longest)
            held, size = [], 0
    yield from _cut(held, longest)


def _cut(held: list[bytes], longest: int) -> Iterator[tuple[list[bytes], int]]:
    words = MARK.join(held).replace(MARK, b" \xff ").split()
    for at in range(0, len(words), RUN):
        yield words[at:at + RUN + longest - 1], min(RUN, len(words) - at)


def count_windows(words: list[bytes], begins: int, longest: int, hot: frozenset[bytes]) -> pa.RecordBatch:
    """The different windows of a run by first word: word, part, following words and counts."""
    place = defaultdict(count().__next__)
    place[MARK]
    found = np.fromiter(map(place.__getitem__, words), np.int64, len(words))
    bits = len(place).bit_length()
    key = lead = found[:begins]
    for k in range(1, longest):  # each column leads the one before by a word; 0 from a piece's end on
        following = found[k:k + begins]
        lead = np.where(lead > 0, np.append(following, np.zeros(begins - len(following), np.int64)), 0)
        key = key << bits | lead
    key = np.sort(key[found[:begins] > 0])
    first = np.flatnonzero(np.diff(key, prepend=-1))
    times, key = np.diff(first, append=len(key)), key[first]
    columns = [key >> bits * k & (1 << bits) - 1 for k in reversed(range(longest))]

    spellings = list(place)
    is_hot = np.fromiter(map(hot.__contains__, spellings), bool, len(spellings))
    part = np.zeros(len(key), np.int64)
    dealt = np.flatnonzero(is_hot[columns[0]])
    if len(dealt):
        part[dealt] = np.fromiter(map(zlib.crc32, spellings), np.int64, len(spellings))[columns[1][dealt]] % PARTS
        order = np.argsort(columns[0] * PARTS + part, kind="stable")
        part, times, columns = part[order], times[order], [c[order] for c in columns]
    starts = np.flatnonzero(np.diff(columns[0] * PARTS + part, prepend=-1))

    names = pa.array(["", *(w.decode() for w in spellings[1:])], pa.string())
    tails = pc.binary_join_element_wise(*[names.take(pa.array(c)) for c in columns[1:]], " ")
    offsets = pa.array(np.append(starts, len(part)), pa.int32())
    return pa.RecordBatch.from_arrays(
        [names.take(pa.array(columns[0][starts])), pa.array(part[starts], pa.int32()),
         pc.binary_join(pa.ListArray.from_arrays(offsets, tails), "\t"),
         pa.ListArray.from_arrays(offsets, pa.array(times, pa.int32()))], ["word", "part", "tails", "times"])


def windows(docs: DataFrame, longest: int = LONGEST) -> DataFrame:
    """Windows with their counts: lang, ``word``, ``part`` of its windows, ``tail`` of following words, ``times``."""
    lower = bytes.maketrans(ascii_uppercase.encode(), ascii_lowercase.encode())
    hot = docs.sparkSession.sparkContext.broadcast(frozenset(w.translate(lower) for w in frequent_words(docs, HOT_WORDS)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column(0).unique():
                texts = batch.column(1).filter(pc.equal(batch.column(0), lang))
                for words, begins in word_runs((text.as_py() for text in texts), longest):
                    found = count_windows(words, begins, longest, hot.value)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang.as_py()] * found.num_rows, pa.string()), *found.columns], ["lang", *found.schema.names])

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("string")).where("text is not null")
    sent = texts.mapInArrow(run, "lang string, word string, part int, tails string, times array<int>")
    return sent.repartition("lang", "word", "part").select(
        "lang", "word", "part", F.inline(F.arrays_zip(F.split("tails", "\t"), "times")).alias("tail", "times"))


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """lang, ``words`` and count of all phrases found ``least`` times or more.

    The row with empty ``words`` holds the number of all words of its language.
    """
    counted, levels = windows(docs, longest), []
    for size in range(longest, 1, -1):
        # all windows of a word with the same next word are in one partition: these sums need no shuffle
        tail = F.substring_index("tail", " ", size - 1)
        sums = counted.groupBy("lang", "word", "part", tail.alias("tail")).agg(F.sum("times").alias("f"))
        # the condition on the count comes first, so that few tails are taken apart
        words = F.when(F.col("f") >= least, F.concat(F.array("word"), F.split("tail", " ")))
        levels.append(sums.select("lang", words.alias("words"), "f").where(~F.array_contains("words", "")))
    totals = counted.rollup("lang", "word").agg(F.sum("times").alias("f")).where("lang is not null")
    found = totals.where((F.col("f") >= least) | F.col("word").isNull()).select(
        "lang", F.array_compact(F.array("word")).alias("words"), "f")
    for level in levels:
        found = found.unionByName(level)
    return found


def mine(docs: DataFrame, top: int = TOP, least: int = LEAST_COUNT, longest: int = LONGEST) -> DataFrame:
    """The ``top`` phrases of every language, from the strongest bond on.

    A phrase of two to ``longest`` words scores 1,000,000 x a^2 / (l x r), rounded
    down: ``a`` is its count, ``l`` and ``r`` are those of its two parts, cut where
    the score is lowest. Phrases that mostly occur inside a longer one are left
    out. Counts are exact, up to 10^16 for a phrase. Null texts have no words, and
    a null language is ``und``. Repeated rows count each time. Equal scores are
    ordered by count, then by the phrase. An empty table gives no phrases.

    Returns lang, rank, phrase, a, l, r, n (words of the language) and score.
    """
    joined = lambda words: F.array_join(words, " ")
    counts = phrase_counts(docs, least, longest).checkpoint()
    known = counts.where(F.size("words") > 0).select(F.col("lang").alias("of"), joined("words").alias("part"), "f")
    totals = counts.where(F.size("words") == 0).select(F.col("lang").alias("of"), F.col("f").alias("n"))
    chosen = counts.where(F.size("words") > 1).select("lang", "words", F.col("f").alias("a"))

    cut = (chosen.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
                 .select("lang", joined("words").alias("phrase"), "a", "k",
                         joined(F.slice("words", F.lit(1), F.col("k"))).alias("left"),
                         joined(F.slice("words", F.col("k") + 1, F.size("words"))).alias("right")))
    for side, name in (("left", "l"), ("right", "r")):
        part = known.withColumnRenamed("f", name)
        cut = cut.join(part, (F.col("lang") == part["of"]) & (F.col(side) == part["part"])).drop("of", "part")
    exact = lambda name: F.col(name).cast("decimal(18,0)")
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (exact("a") * exact("a")), exact("l") * exact("r"))
    scored = (splittable(cut.withColumn("score", score)).groupBy("lang", "phrase", "a")
                 .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    inner = lambda n: F.when(F.size("words") > n, F.transform(
        F.sequence(F.lit(1), F.size("words") - n + 1), lambda at: joined(F.slice("words", at, n)))).otherwise(no_words)
    no_words = F.array().cast("array<string>")
    longer = (chosen.select("lang", F.explode(F.concat(no_words, *map(inner, range(2, longest)))).alias("phrase"), "a")
                    .groupBy(F.col("lang").alias("of"), F.col("phrase").alias("part")).agg(F.max("a").alias("covered")))
    free = (scored.join(longer, (F.col("lang") == F.col("of")) & (F.col("phrase") == F.col("part")), "left").drop("of", "part")
                  .where(F.coalesce(100 * F.col("covered") < COVERED_PERCENT * F.col("a"), F.lit(True))))
    best_first = F.desc("cut.score"), F.desc("a"), "phrase"
    # first the best of each part of a language, so that one task never orders all its phrases
    part = F.pmod(F.xxhash64("phrase"), F.lit(PARTS))
    finalists = free.withColumn("place", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best_first))).where(
        F.col("place") <= top)
    order = Window.partitionBy("lang").orderBy(*best_first)
    return (finalists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
                .join(F.broadcast(totals), F.col("lang") == F.col("of"))  # one row per language
                .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
