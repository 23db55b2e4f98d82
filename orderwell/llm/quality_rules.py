"""Quality rules: counted text statistics and a hashed n-gram likelihood ratio.

Two multinomials over hashed n-grams of words are counted in one pass: one
over all documents, one over those that are trusted. The mean of log(trusted
share / raw share) is taken over a document's words and over its longer n-grams,
and the lower mean is its score. It is near zero for text like the trusted part
and falls for text whose words, or whose phrases, the trusted part lacks. A fixed
threshold turns the score into a verdict, the same on each run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwell.llm.joins import short_list
from orderwell.llm.text import symbol_count, whole, words

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
# Up to so many windows, the bits of a hash that their places leave free tell them apart.
SURE_PLACES = 1 << 16
WINDOW = 3
# Longest n-gram counted. Pairs tell recurring phrases made of ordinary words.
ORDER = 2
# Hashed n-grams share this many buckets, so the fitted ratios are 2 MB at any scale.
BUCKETS = 1 << 18
# Counts added on both sides of each ratio, which keeps rare n-grams near neutral.
PRIOR = 4.0
# Score below which a document is rejected.
MIN_RATIO = -0.3
# Trusted documents that the target multinomial is counted from at most: a
# sample of labelled rows, small enough to send to every task.
MAX_TRUSTED = 50_000


def ngrams(tokens: Column, order: int = ORDER) -> Column:
    """Hashes of all runs of 1 to ``order`` neighbouring words, without their bucket cut."""
    def runs(n: int) -> Column:
        starts = F.slice(tokens, 1, F.greatest(F.size(tokens) - n + 1, F.lit(0)))
        return F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get(tokens, i + k) for k in range(1, n)]))

    single = F.transform(tokens, lambda w: F.xxhash64(w))
    return F.concat(single, *map(runs, range(2, order + 1))) if order > 1 else single


def bucket_of(ngram: Column) -> Column:
    return ngram.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def trusted_sample(labels: DataFrame, limit: int = MAX_TRUSTED) -> DataFrame:
    """doc_id of at most ``limit`` documents labelled as good, drawn by a hash of the id."""
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)


def log_ratios(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """(bucket, ratio): log(trusted count / expected count) of every bucket seen.

    ``trusted`` holds doc_id of at most MAX_TRUSTED documents. The expected count
    is the bucket's share of all n-grams times the number of trusted ones. Without
    trusted documents all ratios are zero.
    """
    flags = F.broadcast(trusted.select(F.col("doc_id").alias("trusted_id")))
    marked = docs.select("doc_id", "text").join(flags, F.col("doc_id") == F.col("trusted_id"), "left")
    # the words are a column of their own, else the text would be split again for every pair
    split = marked.select(F.col("trusted_id").isNotNull().cast("long").alias("trusted"), words(F.col("text")).alias("tokens"))
    counts = (split.select("trusted", F.explode(ngrams(F.col("tokens"))).alias("ngram"))
                    .groupBy(bucket_of(F.col("ngram")).alias("bucket"))
                    .agg(F.count("*").alias("raw"), F.sum("trusted").alias("target"))
                    .checkpoint())
    share = counts.agg(F.sum("target") / F.sum("raw")).scalar()
    return counts.select("bucket", F.log((F.col("target") + PRIOR) / (F.col("raw") * share + PRIOR)).alias("ratio"))


def statistics(docs: DataFrame) -> DataFrame:
    """Counted statistics of each document beside its ``tokens``.

    Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words to doc_id
    and ``text_key``, a hash of the text. Windows are brought together by hashes
    within their document, and those of long texts are then compared by their words.
    Texts without a repeated window, the usual case, need no sorting.
    """
    text = whole(F.col("text"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    first = docs.select("doc_id", F.xxhash64("text").alias("text_key"), words(text).alias("tokens"),
                        lines.alias("lines"), symbol_count(text).alias("n_symbols"))
    counted = first.select(
        "doc_id", "text_key", "tokens", "n_symbols", F.size("tokens").cast("long").alias("n_words"),
        F.length(F.array_join("tokens", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform(F.slice("tokens", 1, F.greatest(F.size("tokens") - WINDOW + 1, F.lit(0))),
                    lambda w, i: F.xxhash64(w, *[F.get("tokens", i + k) for k in range(1, WINDOW)])).alias("windows"))
    # A window's place fills the low bits of its hash, so that one sort of plain
    # numbers brings equal windows together and still tells where they stand.
    place_bits = F.pow(F.lit(2.0), F.length(F.bin(F.size("windows")))).cast("long") - 1
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.transform("windows", lambda h, i: h.bitwiseAND(F.bitwise_not("mask")).bitwiseOR(i.cast("long")))
    ordered = (counted.withColumn("mask", F.when(repeats, place_bits))
                      .withColumn("ordered", F.when(F.col("mask").isNotNull(), F.sort_array(placed))))
    word = lambda w, k: F.get("tokens", w.bitwiseAND(F.col("mask")).cast("int") + k)

    def near(w: Column, i: Column) -> Column:
        """Whether the window beside this one in hash order is the same; in long texts its words have the last say."""
        other = F.get("ordered", i)
        alike = w.bitwiseXOR(other).between(0, F.col("mask"))
        words_agree = F.lit(True)
        for k in range(WINDOW):
            words_agree = words_agree & (word(w, k) == word(other, k))
        return F.coalesce(alike & ((F.col("mask") < SURE_PLACES) | words_agree), F.lit(False))

    found = ordered.withColumn("found", F.sort_array(F.transform(
        F.filter("ordered", lambda w, i: near(w, i - 1) | near(w, i + 1)),
        lambda w: w.bitwiseAND(F.col("mask")).cast("int"))))
    # each repeated window adds the words that the one before it does not cover
    covered = F.aggregate("found", F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")), lambda acc, at: F.struct(
        (acc["words"] + at + WINDOW - F.greatest(at, acc["end"])).alias("words"), (at + WINDOW).alias("end")))
    return found.select("doc_id", "text_key", "tokens", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        F.coalesce(covered["words"], F.lit(0)).cast("long").alias("n_repeat_words"))


def judge(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Statistics, ``base_failed``, ``ratio`` and ``kept`` of every document.

    Documents fail the base rules with fewer than 50 words, or when over half of
    the words lie in repeated three-word windows; others are kept when ``ratio``,
    the lower of their mean log ratios, is at least MIN_RATIO. Null texts are empty and fail. Repeated
    rows get equal verdicts. An empty table gives an empty table.
    """
    counted = statistics(docs).withColumn("row", F.monotonically_increasing_id())
    figures = [c for c in counted.columns if c != "tokens"]
    # at most BUCKETS rows of two numbers, whatever the corpus
    ratios = F.broadcast(log_ratios(docs, trusted))
    # single words come first among the n-grams
    scored = (counted.select(*figures, F.posexplode_outer(ngrams(F.col("tokens"))).alias("place", "ngram"))
                     .select(*figures, (F.col("place") < F.col("n_words")).alias("single"),
                             bucket_of(F.col("ngram")).alias("bucket"))
                     .join(ratios, "bucket", "left")
                     # the n-grams of a document lie in one task, which sums them before the shuffle
                     .groupBy(*figures).agg(F.coalesce(F.least(
                         F.avg(F.when(F.col("single"), F.col("ratio"))),
                         F.avg(F.when(~F.col("single"), F.col("ratio")))), F.lit(0.0)).alias("ratio")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (scored.withColumn("base_failed", failed)
                  .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= MIN_RATIO)).drop("row"))


def keep_good(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The documents that :func:`judge` keeps, with the columns of ``docs``."""
    bad = short_list(judge(docs, trusted).where("not kept")
                     .select(F.col("doc_id").alias("bad_id"), "text_key").distinct())
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["bad_id"])
                     & (F.xxhash64(docs["text"]) == bad["text_key"]), "left_anti")
