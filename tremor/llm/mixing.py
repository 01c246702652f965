"""Mixing sources to target weights by entropy balancing.

A mix gives every document a rate: how often it is taken on average. Of all
rates that give a source's target in words, entropy balancing picks those
closest to taking everything once. They have the form exp(b * size), up to the
most copies allowed: a source that is to grow repeats its long documents more
often, one that is to shrink loses them first. The b of a source minimises the
convex dual of that problem, whose gradient is the words given minus the target.
Newton steps find it, each an aggregate over the sizes that documents have.
Rates then become whole copies.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tremor.llm.running import with_running_total
from tremor.llm.texts import word_count
from tremor.sources.tables import load_table
from tremor.sources.workspace import materialize

# The search for b stops when no source is further from its target than this share of it.
TOLERANCE = 1e-6
MOST_STEPS = 50

# Exchanges between two documents of a source that bring its words closer to the target.
EXCHANGES = 4

# Rows of one source and size are joined with their rate in so many parts.
PARTS = 32


def targets_by_rank(sources: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Add ``number`` and ``target`` to rows of (source, words, documents): a source's rank and share of all words.

    Sources in order of their names, null last, weigh ``weights``, over and
    over. No target exceeds ``most`` times the words a source has; what is
    above is shared out again by weight. That is the level at which the
    sources, filled in proportion to their weights, hold all words: in order
    of the level at which they are full, those before it are full.
    """
    numbered = sources.withColumn("number", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("number") % len(weights) + 1).cast("double")
    ranked = numbered.withColumn("weight", weight).withColumn("full", F.col("words") * most)
    by_level = Window.orderBy(F.col("full") / F.col("weight"), "number")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_level.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing).partitionBy(F.lit(0))
    level = (F.sum("words").over(everything) - F.coalesce(F.sum("full").over(before), F.lit(0.0))) / F.sum(
        "weight"
    ).over(from_here)
    found = ranked.withColumn("level", level)
    top = F.max(F.when(F.col("level") * F.col("weight") <= F.col("full"), F.col("level"))).over(everything)
    return found.withColumn("target", F.least("full", F.col("weight") * top)).select(
        *numbered.columns, "target"
    )


def balanced_rates(sizes: DataFrame, sources: DataFrame, most: float) -> DataFrame:
    """(source, mean, b): rates ``min(most, exp(b * size / mean))`` give the target words of each source.

    ``sizes`` has rows of (source, size, n), where n documents have that size,
    ``sources`` of (source, words, documents, target), where no target exceeds
    ``most`` times the words. Sources without a target or without words get
    no row.
    """
    mean = F.col("words") / F.col("documents")
    # at this b even the smallest documents have the rate that all would need, or the highest
    growth = F.col("target") / F.col("words")
    furthest = F.when(growth > 1, F.lit(math.log(most))).otherwise(F.log(growth)) * mean / F.col("smallest")
    smallest = sizes.where("size > 0").groupBy("source").agg(F.min("size").alias("smallest"))
    state = (
        sources.where("target > 0")
        .join(smallest, "source")
        .select("source", mean.alias("mean"), "target", F.least(furthest, F.lit(0.0)).alias("low"), F.greatest(furthest, F.lit(0.0)).alias("high"))
        .withColumn("b", F.lit(0.0))
    )
    tilt = F.col("size") / F.col("mean")
    rate = F.least(F.lit(most), F.exp(F.col("b") * tilt))
    words = F.col("n") * F.col("size") * rate
    for _ in range(MOST_STEPS):
        given = (
            sizes.join(state, "source")
            .groupBy("source")
            .agg(F.sum(words).alias("given"), F.sum(F.when(rate < most, words * tilt).otherwise(0.0)).alias("slope"))
        )
        off = F.abs(F.col("given") / F.col("target") - 1)
        state = materialize(
            state.join(given, "source")
            .withColumn("off", off)
            .withColumn("low", F.when(F.col("given") <= F.col("target"), F.col("b")).otherwise(F.col("low")))
            .withColumn("high", F.when(F.col("given") > F.col("target"), F.col("b")).otherwise(F.col("high")))
        )
        if (state.agg(F.max("off")).first()[0] or 0.0) < TOLERANCE:
            break
        # The step is taken on the logarithm of the words, which is closer to a straight line. One that leaves
        # the range where b must lie is replaced by the middle of that range.
        step = F.when(F.col("slope") > 0, F.log(F.col("target") / F.col("given")) * F.col("given") / F.col("slope"))
        newton = F.col("b") + step
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        moved = F.when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
        state = state.select("source", "mean", "target", "low", "high", F.when(F.col("off") < TOLERANCE, F.col("b")).otherwise(moved).alias("b"))
    return state.select("source", "mean", "b")


def _exchanged(docs: DataFrame, most: int) -> DataFrame:
    """One exchange for each source: give back copies of one document for copies of another, so that ``short`` shrinks.

    ``docs`` has rows of (source, short, size, row, copies). What a source
    lacks once copies are given back is looked up among the sizes that can be
    added, in one sorted pass; either half of an exchange may be nothing.
    """

    def moves(n: Column, asks: bool) -> Column:
        return F.transform(
            F.sequence(F.lit(0).cast("long"), n),
            lambda k: F.struct(
                (k * F.col("size") + (F.col("short") if asks else F.lit(0.0))).alias("at"),
                F.lit(asks).alias("asks"),
                F.col("row").alias("row"),
                (-k if asks else k).alias("change"),
            ),
        )

    both = docs.select("source", "short", F.inline(F.concat(moves(F.col("copies"), True), moves(most - F.col("copies"), False))))
    upto = Window.partitionBy("source").orderBy("at", "asks", "row", "change")
    added = F.last(F.when(~F.col("asks"), F.struct("at", "row", "change")), ignorenulls=True).over(upto)
    left = F.col("at") - F.coalesce("added.at", F.lit(0.0))
    best = (
        both.withColumn("added", added)
        .where("asks")
        .withColumn("left", left)
        .where(F.abs("left") < F.abs("short"))
        .groupBy("source")
        .agg(F.min(F.struct(F.abs("left").alias("off"), "left", "row", "change", "added")).alias("best"))
        .select("source", "best.*")
    )
    changed = F.when(F.col("row") == F.col("given"), F.col("change")).otherwise(0) + F.when(
        F.col("row") == F.col("added.row"), F.col("added.change")
    ).otherwise(0)
    return docs.join(best.withColumnRenamed("row", "given"), "source", "left").select(
        "source", F.coalesce("left", "short").alias("short"), "size", "row", (F.col("copies") + changed).alias("copies")
    )


def _rounded(docs: DataFrame, most: int) -> DataFrame:
    """Whole ``copies`` from rates, so that the words of each source stay close to the sum of rate times size.

    Documents are passed in order of size and take a copy whenever the rates
    so far add up to another whole number. What a source is still short of
    or above its target is then mended by a few exchanges. They choose among
    two documents of each size, those with the fewest and the most copies.
    """
    size_class = F.floor(8 * F.log2(F.col("size") + 1.0)).cast("long") * 64 + F.pmod(F.xxhash64("id"), F.lit(64))
    # in millionths, so that sums don't depend on the order in which tasks add them up
    millionths = F.round(F.col("rate") * 1e6).cast("long")
    summed = with_running_total(docs, "source", size_class, ["size", "id"], millionths, "before")
    upto = F.floor((F.col("before") + millionths) / 1e6 + 0.5) - F.floor(F.col("before") / 1e6 + 0.5)
    docs = materialize(summed.withColumn("copies", F.least(upto, F.lit(most)).cast("long")).drop("before", "rate"))
    short = docs.groupBy("source").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("short"))
    by_copies = F.struct("copies", "row")
    of_size = docs.where("size > 0").groupBy("source", "size").agg(F.min(by_copies).alias("fewest"), F.max(by_copies).alias("most"))
    mended = materialize(
        of_size.join(short.where("abs(short) >= 1"), "source").select(
            "source", "short", "size", F.inline(F.array_distinct(F.array("fewest", "most")))
        )
    )
    for _ in range(EXCHANGES):
        mended = materialize(_exchanged(mended, most))
    return docs.join(mended.select("row", F.col("copies").alias("mended")), "row", "left").withColumn(
        "copies", F.coalesce("mended", "copies")
    )


def mix(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (1.0, 2.0, 3.0),
    most: int = 3,
    row_col: str | None = None,
) -> DataFrame:
    """How often a mix takes each document: its id, ``size``, ``source_size``, ``target``, ``taken`` and ``copies``.

    Sizes are in words (runs of characters other than ASCII white space).
    Sources, in order of their names and null last, weigh ``weights`` over
    and over; their targets add up to all words, and none exceeds ``most``
    times its source. A document is taken 0 to ``most`` times as a whole and
    ``taken`` counts its words with repeats. The words taken from a source
    come as close to its target as whole documents allow.

    Null and empty texts have size 0 and are never taken. Rows with the same
    id and size are told apart by their place and share a source's target
    like others. The same table gives the same mix. ``row_col`` names an
    integral column that tells rows apart, which is then returned as well.
    """
    row = F.col(row_col) if row_col else F.monotonically_increasing_id()
    rows = materialize(
        docs.select(
            F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"), row.alias("row")
        )
    )
    sizes = materialize(rows.groupBy("source", "size").agg(F.count("*").alias("n")))
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words"), F.sum("n").alias("documents"))
    sources = materialize(targets_by_rank(totals, weights, float(most)))
    names = sources.select(F.col("source").alias("name"), "number")
    sizes = materialize(
        sizes.join(names, F.col("source").eqNullSafe(F.col("name"))).select("name", F.col("number").alias("source"), "size", "n")
    )
    sources = sources.select(F.col("number").alias("source"), "words", "documents", "target")
    rates = balanced_rates(sizes, sources, float(most))
    rate = F.when(F.col("size") > 0, F.least(F.lit(float(most)), F.exp(F.col("b") * F.col("size") / F.col("mean"))))
    rated_sizes = (
        sizes.join(sources.drop("documents"), "source")
        .join(rates, "source", "left")
        .withColumn("rate", F.coalesce(rate, F.lit(0.0)))
        .select("name", F.col("size").alias("of_size"), F.col("source").alias("number"), "words", "target", "rate")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    )
    same = F.col("source").eqNullSafe(F.col("name")) & (F.col("size") == F.col("of_size"))
    rated = rows.join(rated_sizes, same & (F.pmod("row", F.lit(PARTS)) == F.col("part"))).select(
        "row", "id", "size", F.col("number").alias("source"), "words", "target", "rate"
    )
    return _rounded(materialize(rated), most).select(
        F.col("id").alias(id_col),
        "size",
        F.col("words").alias("source_size"),
        "target",
        (F.col("copies") * F.col("size")).alias("taken"),
        "copies",
        *([F.col("row").alias(row_col)] if row_col else []),
    )


def mix_of_table(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of all rows of the ``documents`` table whose sources weigh 1, 2, 3 in turn."""
    return mix(load_table(spark, folder, "documents"))
