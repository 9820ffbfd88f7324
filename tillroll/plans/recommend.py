"""Items to recommend to customers, learned from everyone's purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll.constants import DEFAULT_END, DEFAULT_K
from tillroll.operators.itemsets import frequent_pairs, ticket_items
from tillroll.operators.numbering import rank_within
from tillroll.session import saved
from tillroll.sources import tables


def item_neighbours(sales: DataFrame, shares: DataFrame, most: int, min_share: float) -> DataFrame:
    """item, other, excess: up to `most` items each that sell better together with an item than alone.

    `excess` is the share of the item's tickets that hold the other item, less that
    item's share (`shares`: item, tickets, share) of all tickets.  Pairs on fewer tickets
    than `min_share` of all say too little and count as unrelated.
    """
    pairs = frequent_pairs(ticket_items(sales), min_share)
    sides = F.array(*(F.struct(F.col(a).alias("item"), F.col(b).alias("other")) for a, b in
                      (("item_a", "item_b"), ("item_b", "item_a"))))
    both = pairs.select(F.inline(sides), F.col("tickets").alias("together"))
    usual = shares.select(F.col("item").alias("other"), F.col("share").alias("usual"))
    excess = F.col("together") / F.col("tickets") - F.col("usual")
    order = Window.partitionBy("item").orderBy(F.desc("excess"), "other")
    return (both.join(shares, "item").join(usual, "other").select("item", "other", excess.alias("excess"))
            .where("excess > 0").withColumn("n", F.row_number().over(order)).where(F.col("n") <= most).drop("n"))


def recommend(sales: DataFrame, k: int, neighbours: int = 50, min_share: float = 0.001) -> DataFrame:
    """The k strongest recommendations for every customer of `sales`: customer_sk, rank, item_sk.

    An item's strength is its share of all tickets plus, averaged over the customer's own
    items, how much more often it sells with them.  Own items are never recommended.

    Candidates are the neighbours of a customer's items and the best-selling items, as
    many as k and the customer's own ones together.  So k new ones are among them where
    they exist, and the candidates grow with the purchases, not with customers times items.
    """
    bought = sales.select(F.col("ss_customer_sk").alias("customer"), F.col("ss_item_sk").alias("item"))
    own = saved(bought.where("customer is not null and item is not null").distinct(), "own-items")
    tickets = ticket_items(sales).groupBy("item").agg(F.count("*").alias("tickets"))
    known = own.select("item").distinct().join(tickets, "item", "left").fillna(0, ["tickets"])
    place = F.struct("tickets", "item")  # no two items share one
    together = known.select(F.lit(0).alias("all"), "item", "tickets", place.alias("place"))
    items = saved(rank_within(together, "all", "place", "sales_rank").drop("all", "place"), "best-sellers")
    total = items.agg(F.greatest(F.sum("tickets"), F.lit(1)), F.count("*")).first()
    shares = items.select("item", "tickets", (F.col("tickets") / total[0]).alias("share"))

    customers = own.groupBy("customer").agg(F.count("*").alias("n"))
    enough = F.sequence(F.lit(1), F.least(F.col("n") + k, F.lit(total[1])).cast("int"))
    best = (customers.select("customer", F.explode(enough).alias("sales_rank"))
            .join(items, "sales_rank").select("customer", "item", F.lit(0.0).alias("excess")))
    near = (own.join(item_neighbours(sales, shares, neighbours, min_share), "item").join(customers, "customer")
            .select("customer", F.col("other").alias("item"), (F.col("excess") / F.col("n")).alias("excess")))
    scored = (best.unionByName(near).groupBy("customer", "item").agg(F.sum("excess").alias("excess"))
              .join(own, ["customer", "item"], "left_anti").join(shares, "item"))
    order = Window.partitionBy("customer").orderBy(F.desc("strength"), "item")
    return (scored.withColumn("strength", F.round(F.col("excess") + F.col("share"), 12))
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select(F.col("customer").alias("customer_sk"), "rank", F.col("item").alias("item_sk")))


def recommend_items_to_customers(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K, end: int = DEFAULT_END
                                 ) -> DataFrame:
    """Recommendations from the purchases up to `end`."""
    sales = tables.store_sales(spark, tables_dir)
    return recommend(sales.where(F.col("ss_sold_date_sk") <= end).where("ss_customer_sk is not null"), k)
