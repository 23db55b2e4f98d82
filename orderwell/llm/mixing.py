"""Mix sources to target weights by weighted sampling without replacement.

Every document gets an exponential key divided by its quality weight
(Efraimidis and Spirakis): in the order of these keys, any prefix of a source is
a weighted sample of it. A source whose target is larger than itself is taken in
complete epochs first; the rest of its target is a prefix of the key order.

The prefix sums never sort a whole source. The key order is cut into narrow slices,
slice totals locate the slice where the budget ends, and only the documents of that
slice are put in order. The outcome per source is one cut in
the key order, so the decision on a document needs its own row and that cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderwell.llm.joins import short_list
from orderwell.llm.text import symbol_count, whole, word_count

# Slices per unit of the key. Weights are at most 1, so that no slice is expected to hold more
# than one document in SLICES of its source. One slice is sorted by one task.
SLICES = 512
MAX_EPOCHS = 3


def quality_weight(text: Column) -> Column:
    """Sampling weight of a text in [0.1, 1]: it falls with the share of symbols."""
    share = symbol_count(text) / F.greatest(F.length(whole(text)), F.lit(1))
    return 1.0 - 0.9 * F.least(F.lit(1.0), 10.0 * share)


def exponential_key(seed: int, weight: Column, *identity: Column) -> Column:
    """-ln(u) / weight, with u in (0, 1) drawn from a hash of the row's identity."""
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity), 11) + 0.5) / float(1 << 53)
    return -F.log(u) / weight


def measure(docs: DataFrame, seed: int = 17) -> DataFrame:
    """Each document as ``doc`` beside its source, size in words, key and slice."""
    keyed = docs.select(
        F.struct(*docs.columns).alias("doc"), F.col("source"), word_count(F.col("text")).alias("size"),
        exponential_key(seed, quality_weight(F.col("text")), F.col("doc_id"), F.col("text")).alias("key"))
    return keyed.withColumn("slice", F.floor(F.col("key") * SLICES).cast("int"))


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Weights that repeat along the sources in code point order, null last.

    ``sources`` has one row per source, so the single ordering below handles one
    row per source and not one per document.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.select("*", F.element_at(F.array(*map(F.lit, cycle)), place % len(cycle) + 1).alias("weight"))


def share_out(sources: DataFrame, ratio: float = 1.0, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target``: the words each source shall give.

    ``ratio`` times all words are shared by ``weight``. No target exceeds
    ``max_epochs`` times its source; what is above is shared again by weight
    among the others until none is above. That end is found directly: with the
    sources in order of limit to weight, those before some point get their
    limit, and those after it one common rate per weight.
    """
    order = Window.orderBy("full", F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole_table = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    limits = (sources.withColumn("limit", F.col("source_size") * float(max_epochs))
                     .withColumn("full", F.col("limit") / F.col("weight")))
    rates = limits.withColumn("rate", (F.sum("source_size").over(whole_table) * ratio
                                       - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
                              / F.sum("weight").over(after))
    common = F.first(F.when(F.col("full") > F.col("rate"), F.col("rate")), ignorenulls=True).over(whole_table)
    return (rates.withColumn("common", common)
                 .withColumn("target", F.when(F.col("full") <= F.coalesce("common", F.col("full")), F.col("limit"))
                                        .otherwise(F.col("common") * F.col("weight")))
                 .drop("limit", "full", "rate", "common"))


def cuts(measured: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: complete epochs, and the last slice and key of the fractional one.

    ``measured`` has source, size, key and slice of every document; ``targets``
    has source, source_size and target.
    """
    goal = targets.select(
        "source", "source_size", "target",
        F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
         .cast("long").alias("epochs")).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    running = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slices = (measured.groupBy("source", "slice").agg(F.sum("size").alias("words"))
                      .withColumn("before", F.sum("words").over(running) - F.col("words")))
    same = lambda a, b: a["source"].eqNullSafe(b["source"])
    ends = (slices.join(goal, same(slices, goal))
                  .where((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("words")))
                  .select(slices["source"].alias("end_source"), F.col("slice").alias("end_slice"), "before", "rest"))
    inside = measured.join(ends, measured["source"].eqNullSafe(ends["end_source"])
                           & (measured["slice"] == ends["end_slice"]))
    ordered = Window.partitionBy("source").orderBy("key", "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # a document is taken when more than half of it lies within the budget
    taken = F.col("before") + F.sum("size").over(ordered) - F.col("size") / 2 <= F.col("rest")
    last = (inside.withColumn("taken", taken).groupBy(F.col("source").alias("end_source"))
                  .agg(F.max("slice").alias("end_slice"), F.max(F.when(F.col("taken"), F.col("key"))).alias("end_key")))
    return (goal.join(last, goal["source"].eqNullSafe(last["end_source"]), "left")
                .drop("end_source", "rest").withColumnRenamed("source", "mix_source"))


def copies(measured: DataFrame, cut: DataFrame) -> DataFrame:
    """Add ``copies``, how often the mix takes each document, and its source's figures."""
    extra = (F.col("slice") < F.col("end_slice")) | ((F.col("slice") == F.col("end_slice"))
                                                      & (F.col("key") <= F.col("end_key")))
    cut = short_list(cut)
    return (measured.join(cut, measured["source"].eqNullSafe(cut["mix_source"]))
                    .withColumn("copies", F.col("epochs") + F.when(extra, 1).otherwise(0)))


def plan_mix(slim: DataFrame, cycle: tuple[float, ...] = (5.0, 2.0, 1.0), ratio: float = 1.0,
             max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """The cuts of every source for weights that follow the order of the sources."""
    sources = slim.groupBy("source").agg(F.sum("size").alias("source_size"))
    return cuts(slim, share_out(cyclic_weights(sources, cycle), ratio, max_epochs))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: every document as often as the mix takes it.

    Null texts have no words. Sources may be null and form one source. Rows that
    are equal in all of doc_id and text share a key and are taken together. An
    empty table gives an empty table. The same rows give the same mix on every
    run. Columns are those of ``docs``.
    """
    measured = measure(docs)
    slim = measured.select("source", "size", "key", "slice").checkpoint()
    chosen = copies(measured, plan_mix(slim, **options)).where(F.col("copies") > 0)
    return (chosen.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))))
                  .select("doc.*"))
