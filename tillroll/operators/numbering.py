"""Line numbers within a group (a file), without gathering a group into one task.

Rows are range-partitioned on (group, order), so a group larger than one
partition spans several tasks.  Each task numbers its rows from 0 per group,
in order, and each group's numbers are then shifted by the row counts of the
same group in earlier partitions (one small row per partition and group).

Range bounds come from a sample and can differ from one computation to the next,
so the rows are saved together with their partition's number, and everything
after that reads the saved copy.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.session import saved


def _local_numbers(group: str):
    def number(batches):
        carry_key, carry = None, 0
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(_local=pd.Series(dtype="int64"))
                continue
            run = (pdf[group] != pdf[group].shift()).cumsum()
            local = pdf.groupby(run).cumcount().astype("int64")
            if pdf[group].iloc[0] == carry_key:
                local[run == run.iloc[0]] += carry
            last = run == run.iloc[-1]
            carry_key, carry = pdf[group].iloc[-1], int(local[last].iloc[-1]) + 1
            yield pdf.assign(_local=local)
    return number


def number_within(df: DataFrame, group: str, order: str, alias: str = "line_no") -> DataFrame:
    """`df` with `alias`: the row's 0-based position within its group by `order`.

    All columns of `df` pass through an Arrow batch step, so keep them narrow.
    """
    ordered = (df.repartitionByRange(group, order).sortWithinPartitions(group, order)
               .withColumn("_part", F.spark_partition_id()))
    schema = T.StructType(ordered.schema.fields + [T.StructField("_local", T.LongType())])
    local = saved(ordered.mapInPandas(_local_numbers(group), schema), "numbered-lines")
    counts = local.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("_part", group, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    numbered = local.join(bases, ["_part", group])
    return numbered.select(*df.columns, (F.col("_base") + F.col("_local")).alias(alias))


def rank_within(df: DataFrame, group: str, value: str, alias: str = "rank") -> DataFrame:
    """`df` with `alias` = 1 + the number of rows in the same group with a larger `value`.

    Equal values share a rank and the next rank is skipped.  Rows are
    range-partitioned on (group, value descending), which never splits equal
    keys across partitions; each partition ranks its slice of a group, and the
    rows of the same group in earlier partitions, all larger, are added.
    """
    ordered = saved(df.repartitionByRange(F.col(group), F.col(value).desc())
                    .withColumn("_part", F.spark_partition_id()), "ranked-slices")
    local = ordered.withColumn("_local", F.rank().over(
        Window.partitionBy("_part", group).orderBy(F.col(value).desc())))
    counts = local.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select("_part", group, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    ranked = local.join(bases, ["_part", group])
    return ranked.select(*df.columns, (F.col("_base") + F.col("_local")).cast("int").alias(alias))


def sum_below(df: DataFrame, by: str, amount: str, alias: str) -> DataFrame:
    """`df`, one row per value of `by`, with `alias`: the sum of `amount` over all rows with a smaller `by`.

    Rows are range-partitioned on `by`; each partition sums up its slice, and the totals
    of earlier partitions, one number each, are added.
    """
    slices = saved(df.repartitionByRange(by).withColumn("_part", F.spark_partition_id()), "summed-slices")
    local = slices.withColumn("_local", F.sum(amount).over(
        Window.partitionBy("_part").orderBy(by).rowsBetween(Window.unboundedPreceding, -1)))
    before = Window.orderBy("_by").rowsBetween(Window.unboundedPreceding, -1)
    totals = slices.groupBy(F.col("_part").alias("_by")).agg(F.sum(amount).alias("_total"))
    earlier = totals.select(F.col("_by").alias("_part"), F.sum("_total").over(before).alias("_base"))
    zero = F.lit(0).cast(df.schema[amount].dataType)
    return (local.join(F.broadcast(earlier), "_part")  # one row per partition
            .select(*df.columns, (F.coalesce("_local", zero) + F.coalesce("_base", zero)).alias(alias)))
