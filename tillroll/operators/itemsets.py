"""Frequent item sets of sales tickets, found level by level (Apriori).

Only frequent items can be part of a frequent set, so every level starts
from tickets' frequent items.  Level k+1 extends each ticket's frequent
k-sets by one of the ticket's frequent items greater than the set's last
item, through an equi-join on the ticket; candidates are counted with partial
aggregates and kept when they reach the threshold.  Adaptive execution splits
a ticket with very many lines across tasks (skew join).  Each level's
occurrences are checkpointed to the shared checkpoint folder, which cuts the
lineage, so a lost executor only repeats the current level.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import checkpoint_root, saved


def ticket_items(sales: DataFrame) -> DataFrame:
    """ticket, item: the distinct items of each ticket."""
    return sales.select(F.col("ss_ticket_number").alias("ticket"),
                        F.col("ss_item_sk").alias("item")).where(F.col("ticket").isNotNull()).distinct()


def support_threshold(tickets: Column | int, min_share: float):
    """max(2, ceil(min_share x tickets)), as a Column or an int."""
    if isinstance(tickets, int):
        return max(2, math.ceil(min_share * tickets))
    return F.greatest(F.lit(2), F.ceil(F.lit(min_share) * tickets))


def _frequent_items(items: DataFrame, threshold: Column) -> DataFrame:
    counts = items.groupBy("item").agg(F.count(F.lit(1)).alias("tickets"))
    return counts.where(F.col("tickets") >= threshold)


def _frequent_by_ticket(items: DataFrame, threshold: Column) -> tuple[DataFrame, DataFrame]:
    """(item counts of the frequent items, their (ticket, item) rows hash-partitioned by ticket).

    The rows are checkpointed with their partitioning, so later joins on the
    ticket reuse it instead of shuffling again.
    """
    checkpoint_root(items.sparkSession)
    counts = _frequent_items(items, threshold).checkpoint()
    rows = items.join(counts.select("item"), "item", "left_semi").repartition("ticket").checkpoint()
    return counts, rows


def frequent_pairs(items: DataFrame, min_share: float) -> DataFrame:
    """item_a < item_b found together on at least the threshold of tickets.

    Columns: item_a, item_b, tickets, support (tickets / all tickets).
    """
    items = saved(items, "ticket-items")
    n = int(items.select(F.count_distinct("ticket")).first()[0])
    threshold = F.lit(support_threshold(n, min_share))
    _, frequent = _frequent_by_ticket(items, threshold)
    left = frequent.select("ticket", F.col("item").alias("item_a"))
    right = frequent.select("ticket", F.col("item").alias("item_b"))
    pairs = (left.join(right, "ticket").where(F.col("item_a") < F.col("item_b"))
             .groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("tickets")))
    return (pairs.where(F.col("tickets") >= threshold)
            .select("item_a", "item_b", "tickets", (F.col("tickets") / F.lit(max(n, 1))).cast("double").alias("support")))


def frequent_itemsets(items: DataFrame, min_share: float, max_size: int | None = None) -> DataFrame:
    """Every item set on at least the threshold of tickets: items (ascending), size, tickets."""
    items = saved(items, "ticket-items")
    n = int(items.select(F.count_distinct("ticket")).first()[0])
    threshold = F.lit(support_threshold(n, min_share))
    level_counts, frequent = _frequent_by_ticket(items, threshold)
    occurrences = frequent.select("ticket", F.array("item").alias("items"))
    results = [level_counts.select(F.array("item").alias("items"), F.lit(1).alias("size"), "tickets")]
    size = 1
    while max_size is None or size < max_size:
        extended = (occurrences.join(frequent, "ticket")
                    .where(F.col("item") > F.element_at("items", -1))
                    .select("ticket", F.concat("items", F.array("item")).alias("items")))
        counts = (extended.groupBy("items").agg(F.count(F.lit(1)).alias("tickets"))
                  .where(F.col("tickets") >= threshold)).checkpoint()
        if counts.isEmpty():
            break
        size += 1
        results.append(counts.select("items", F.lit(size).alias("size"), "tickets"))
        occurrences = (extended.join(counts.select("items"), "items", "left_semi")
                       .repartition("ticket").checkpoint())
    out = results[0]
    for level in results[1:]:
        out = out.unionByName(level)
    return out.select(F.col("items").cast("array<bigint>"), F.col("size").cast("int"),
                      F.col("tickets").cast("bigint"))
