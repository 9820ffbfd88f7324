"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key with its quality weight as the rate
(Efraimidis and Spirakis), so that taking the smallest keys first is a weighted
sample.  A source whose target exceeds its size is taken whole as often as it fits;
what remains of the target is filled in key order.

No source is sorted whole: keys fall into ordered bins, the bins' sizes are summed
per source, and only the documents of the one bin in which a source's target ends
are put in order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.session import saved
from tillroll.sources.tables import read_table


def word_count(text: Column) -> Column:
    """Words of a text; a null or blank one has none."""
    words = F.array_remove(F.split(F.coalesce(text, F.lit("")), "[ \\t\\n\\x0B\\f\\r]+"), "")
    return F.size(words).cast("long")


def plain_text_weight(text: Column) -> Column:
    """A quality weight from 0.1 to 1: lower for texts full of symbols and digits."""
    odd = F.try_divide(F.regexp_count(text, F.lit("[#*$%&|<>{}\\[\\]_=0-9]")), F.length(text))
    return F.greatest(F.lit(0.1), 1 - 5 * F.coalesce(odd, F.lit(0.0)))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], volume: float, max_repeats: float) -> DataFrame:
    """`sizes` (source, source_size) with the target of each source.

    Sources in code point order, null last, take `weights` in turn and share
    `volume` times all sizes by weight.  A target stops at `max_repeats` times its
    source's size; the excess goes to the others by weight until none is above.
    That is one water level: with sources ordered by cap per weight, it is the
    largest of the levels that result when the first sources are full.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    capped = (sizes.withColumn("_weight", F.array(*(F.lit(float(w)) for w in weights))[turn])
              .withColumn("_cap", max_repeats * F.col("source_size")))
    fullest_first = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last())
    before = fullest_first.rowsBetween(Window.unboundedPreceding, -1)
    rest = fullest_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = ((volume * F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
             / F.sum("_weight").over(rest))
    return (capped.withColumn("_level", level)
            .withColumn("target", F.least("_cap", F.max("_level").over(everything) * F.col("_weight")))
            .select("source", "source_size", "target"))


def mix(docs: DataFrame, weights: tuple[float, ...], volume: float = 1.5, max_repeats: float = 2.0,
        seed: int = 17) -> DataFrame:
    """`docs` (source, size, quality_weight, draw_id, any others) with the mix's decision per row.

    Adds `source_size`, `target` (both of the row's source) and `taken`: the words
    the mix takes from the row, a multiple of its size.  `draw_id` seeds a row's
    draw, so reruns agree; rows equal in it are interchangeable.  The document on
    which a target ends is taken if that brings the source nearer to the target.
    Null sources form a source of their own; sizes of 0 are never taken.

    The table is read several times, so save it first if its columns are costly.
    """
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "draw_id"), 11) + 0.5) / float(1 << 53)
    bins = 1 << max(4, math.ceil(math.log2(docs.count() + 1) / 2))  # about as many bins as documents in one
    keyed = (docs.withColumn("_key", -F.log(uniform) / F.col("quality_weight"))
             .withColumn("_bin", F.floor((1 - F.exp(-F.col("_key"))) * bins)))

    per_bin = keyed.groupBy("source", "_bin").agg(F.sum("size").alias("_bin_size"))
    targets = source_targets(per_bin.groupBy("source").agg(F.sum("_bin_size").alias("source_size")),
                             weights, volume, max_repeats)
    rounds = F.coalesce(F.floor(F.try_divide(F.col("target"), F.col("source_size"))), F.lit(0))
    targets = (targets.withColumn("_rounds", rounds)
               .withColumn("_left", F.col("target") - F.col("_rounds") * F.col("source_size")))
    upto = Window.partitionBy("source").orderBy("_bin").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    named = targets.withColumnRenamed("source", "_source")
    same = F.col("source").eqNullSafe(F.col("_source"))
    last = (per_bin.withColumn("_end", F.sum("_bin_size").over(upto)).join(named, same)
            .where((F.col("_end") > F.col("_left")) & (F.col("_end") - F.col("_bin_size") <= F.col("_left")))
            .groupBy("_source", "source_size", "target", "_rounds", "_left")
            .agg(F.min(F.struct("_bin", (F.col("_end") - F.col("_bin_size")).alias("start"))).alias("_last")))

    placed = keyed.join(last, same, "left")
    taken = lambda more: ((F.coalesce(F.col("_rounds"), F.lit(0)) + more.cast("int")) * F.col("size")).cast("long")
    outside = (placed.where(~F.coalesce(F.col("_bin") == F.col("_last._bin"), F.lit(False)))
               .withColumn("taken", taken(F.coalesce(F.col("_bin") < F.col("_last._bin"), F.lit(False)))))
    in_order = Window.partitionBy("source").orderBy("_key", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = F.col("_last.start") + F.coalesce(F.sum("size").over(in_order), F.lit(0))
    ending = (placed.where(F.col("_bin") == F.col("_last._bin"))
              .withColumn("_before", before)
              .withColumn("taken", taken(F.col("_before") + F.col("size") / 2 <= F.col("_left"))))
    columns = [*docs.columns, *(F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("source_size", "target")), "taken"]
    return outside.select(*columns).unionByName(ending.select(*columns))


def _drawn(docs: DataFrame) -> DataFrame:
    """The columns that `mix` needs, beside those of `docs`."""
    return docs.select("*", word_count(F.col("text")).alias("size"),
                       plain_text_weight(F.col("text")).alias("quality_weight"),
                       F.xxhash64("doc_id", "text").alias("draw_id"))


#: Weights that the sources take in turn.
TURNS = (3, 1, 2)


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix takes from each document, repeats counted."""
    docs = _drawn(read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")).drop("text")
    return mix(saved(docs, "mix-sizes"), TURNS).select("doc_id", "size", "source_size", "target", "taken")


def repeat_by_mix(docs: DataFrame) -> DataFrame:
    """The mix itself: each row of `docs` as often as the mix takes it."""
    mixed = mix(saved(_drawn(docs.select(F.struct("*").alias("row"), "doc_id", "source", "text")).drop("text"),
                      "mix-rows"), TURNS)
    times = F.try_divide(F.col("taken"), F.col("size")).cast("int")
    return (mixed.where("taken > 0").withColumn("_copy", F.explode(F.array_repeat(F.lit(0), times)))
            .select("row.*"))
