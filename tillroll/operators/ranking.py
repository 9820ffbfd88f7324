"""Deterministic top-k rankings.

All three forms end in Spark's TakeOrderedAndProject or a window group limit,
so each task keeps at most k rows per group before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def key_text(key: str) -> Column:
    """The key as decimal text, for text-order tie breaks ('9' > '10')."""
    return F.col(key).cast("string")


def top_k_distinct_totals(totals: DataFrame, key: str, total: str, k: int) -> DataFrame:
    """The k largest distinct totals, descending, each with one key.

    Keys with equal totals collapse to one row holding the greatest key
    compared as text.  k <= 0 gives no rows.
    """
    by_total = totals.groupBy(total).agg(F.max_by(F.col(key), key_text(key)).alias(key))
    return by_total.orderBy(F.col(total).desc()).limit(max(k, 0)).select(key, total)


def top_k_by(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows in the given order (ties kept as separate rows)."""
    return df.orderBy(*order).limit(max(k, 0))


def with_position(df: DataFrame, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first k rows in the given order with their position from 1.

    The limit runs first, so the numbering window sees only k rows.
    """
    top = top_k_by(df, order, k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: str | list[str], order: list[Column], k: int,
                    rank: str = "rank") -> DataFrame:
    """Per group, the first k rows in the given order with their position from 1.

    Spark plans the `rank <= k` filter as a partial window group limit before
    the shuffle, so even a group holding a third of all rows sends at most k
    rows per task.
    """
    group = [group] if isinstance(group, str) else list(group)
    if k <= 0:
        return df.withColumn(rank, F.lit(None).cast("int")).limit(0)
    window = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank, F.row_number().over(window).cast("int"))
            .where(F.col(rank) <= F.lit(k)))


def rank_totals(totals: DataFrame, key: str, total: str, k: int, ties: str = "collapse") -> DataFrame:
    """The k largest totals, descending.

    ties='collapse': equal totals give one row with the greatest key as text.
    ties='keep': every key keeps its row; equal totals are ordered by key as
    text ascending, and rows tied at position k are cut by that order.
    """
    if ties == "collapse":
        return top_k_distinct_totals(totals, key, total, k)
    if ties == "keep":
        return top_k_by(totals, [F.col(total).desc(), key_text(key).asc()], k).select(key, total)
    raise ValueError(f"ties must be 'collapse' or 'keep', not {ties!r}")
