"""How filters interact: what each removes in every order in which they can be applied.

A filter looks strong or useless depending on those before it. Documents are
first counted by the set of filters they fail, a mask with one bit for each.
A recursive query then builds all orders of the filters letter by letter. It
carries the masks and the bits applied so far, and every level of the
recursion says what its filter does to each mask. That part is of the same
small size for any corpus; the counts are joined to it afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tremor.llm.texts import WORD
from tremor.sources.tables import load_table
from tremor.sources.workspace import materialize

# All orders of more filters than this would be too many rows to read.
MOST_FILTERS = 7

# Each row is a mask after the last filter of an order: kept, removed by that filter, or failing it but removed before.
STEPS_SQL = """
WITH RECURSIVE steps(filter_order, letter, step, applied, mask, kept, removed, redundant, unique_fails) AS (
  SELECT '', '', 0, 0, mask, true, false, false, false FROM {masks}
  UNION ALL
  SELECT concat(s.filter_order, f.letter), f.letter, s.step + 1, s.applied | f.bit, s.mask,
         s.mask & (s.applied | f.bit) = 0,
         s.mask & f.bit != 0 AND s.mask & s.applied = 0,
         s.mask & f.bit != 0 AND s.mask & s.applied != 0,
         s.mask = f.bit
  FROM steps s JOIN {filters} f ON s.applied & f.bit = 0
)
SELECT * FROM steps WHERE step > 0
"""


def interactions(rows: DataFrame, fails: Mapping[str, Column], part: Column, losses: Mapping[str, Column]) -> DataFrame:
    """What every filter removes at each step of every order, for each part of the rows.

    ``fails`` has for each filter, named by one letter, whether a row fails
    it (null: no). ``losses`` names conditions whose rows are counted among
    those removed (null: not met).

    Returns for each ``part``, ``filter_order`` and ``step`` (from 1) the
    number of rows ``kept`` after the step, ``removed`` by it, ``redundant``
    (failing its filter but removed earlier), ``unique_fails`` (failing its
    filter only), one column for each of ``losses``, and ``shapley``: what its
    filter removes in all orders together. Zeros are included; a table
    without rows has no parts.
    """
    letters = list(fails)
    if not 1 <= len(letters) <= MOST_FILTERS or any(len(x) != 1 for x in letters):
        raise ValueError(f"name 1 to {MOST_FILTERS} filters by one letter each")
    bits = [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(fails.values())]
    mask = bits[0]
    for bit in bits[1:]:
        mask = mask.bitwiseOR(bit)
    cells = materialize(
        rows.select(part.alias("part"), mask.alias("mask"), *(F.when(x, 1).otherwise(0).alias(name) for name, x in losses.items()))
        .groupBy("part", "mask")
        .agg(F.count("*").alias("n"), *(F.sum(name).alias(name) for name in losses))
    )
    filters = rows.sparkSession.createDataFrame([(x, 1 << i) for i, x in enumerate(letters)], "letter string, bit int")
    steps = materialize(rows.sparkSession.sql(STEPS_SQL, masks=cells.select("mask").distinct(), filters=filters))

    def of(flag: str, count: str = "n") -> Column:
        return F.sum(F.when(F.col(flag), F.col(count)).otherwise(0)).cast("long")

    measured = (
        steps.join(cells, "mask")
        .groupBy("part", F.col("filter_order").alias("applied"), "letter")
        .agg(
            *(of(flag).alias(flag) for flag in ("kept", "removed", "redundant", "unique_fails")),
            *(of("removed", name).alias(name) for name in losses),
        )
    )
    orders = steps.where(F.col("step") == len(letters)).select("filter_order").distinct()
    whole = orders.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(letters))))).withColumn(
        "applied", F.substring("filter_order", F.lit(1), F.col("step"))
    )
    every = materialize(whole.join(measured, "applied"))
    total = every.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    return every.join(total, ["part", "letter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *losses, "shapley"
    )


def text_failures(text: str | Column) -> dict[str, Column]:
    """Filters on a text alone: A short, B repetitive, C shouting, D holding symbols of code or markup."""
    text = F.col(text) if isinstance(text, str) else text
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals.cast("long") > 10 * F.length(text).cast("long"),
        "D": text.rlike(r"[#$%&*|]"),
    }


def audit_filters(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_col: str = "lang",
) -> DataFrame:
    """``interactions`` of the text filters A to D and of E, which removes copies, for each language.

    A document fails E if its text is identical to that of any document with
    a smaller id, whatever happens to that one. ``good_lost`` and
    ``toxic_lost`` count the removed documents that ``labels`` marks as of good
    quality or as toxic; a document with several labels counts once.

    Null texts count as empty, null languages as an empty one. Rows without
    an id are never copies and have no labels; rows that share an id are judged
    by it alike. Other columns are ignored.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            F.coalesce(F.col(part_col), F.lit("")).alias("part"),
            F.unhex(F.sha2(text, 256)).alias("digest"),
            *(failed.alias(letter) for letter, failed in text_failures(text).items()),
        )
    )
    firsts = rows.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    known = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    judged = rows.join(firsts, ["digest", "id"], "left").join(known, "id", "left")
    fails = {letter: F.col(letter) for letter in "ABCD"} | {"E": F.col("first").isNull() & F.col("id").isNotNull()}
    return interactions(judged, fails, F.col("part"), {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})


def filter_audit_of_table(spark: SparkSession, folder: str) -> DataFrame:
    """How five filters interact over all rows of ``documents``, in all 120 orders."""
    return audit_filters(load_table(spark, folder, "documents"), load_table(spark, folder, "labels"))
