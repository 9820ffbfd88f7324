"""Per-store and per-customer measures over a date range.

Each query filters the sales rows (the range and non-null tests reach the
Parquet scan), aggregates per key with a partial aggregate before the
shuffle, and only then joins or ranks the much smaller per-key rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.constants import DEFAULT_END, DEFAULT_K, DEFAULT_START
from tillroll.functions.dates import period_of
from tillroll.operators.numbering import rank_within
from tillroll.operators.ranking import key_text, top_k_per_group, with_position
from tillroll.plans.typed_reports import floor_space_per_key, sales_in_range, store_net_paid_totals
from tillroll.sources import tables


def _sales(spark, tables_dir, start, end, required):
    return sales_in_range(tables.store_sales(spark, tables_dir), start, end, required)


def _ratio(numerator: str, denominator: str):
    """numerator / denominator as double; null when the denominator is 0."""
    den = F.col(denominator).cast("double")
    return F.when(den != F.lit(0.0), F.col(numerator).cast("double") / den)


def net_paid_by_hour_of_day(spark: SparkSession, tables_dir: str, start: int = DEFAULT_START,
                            end: int = DEFAULT_END) -> DataFrame:
    """Net paid and line count per store and hour of the day."""
    rows = _sales(spark, tables_dir, start, end, ["ss_store_sk", "ss_sold_time_sk", "ss_net_paid"])
    hour = F.floor(F.col("ss_sold_time_sk") / F.lit(3600)).cast("int")
    out = rows.groupBy(F.col("ss_store_sk").alias("store_sk"), hour.alias("hour")).agg(
        F.sum("ss_net_paid").alias("net_paid"), F.count(F.lit(1)).alias("lines"))
    return out.select("store_sk", "hour", F.col("net_paid").cast("double"), "lines")


def customer_visit_frequency(spark: SparkSession, tables_dir: str, start: int = DEFAULT_START,
                             end: int = DEFAULT_END) -> DataFrame:
    """How many customers made each number of separate tickets, and what they paid."""
    rows = _sales(spark, tables_dir, start, end, ["ss_customer_sk"])
    per_customer = rows.groupBy("ss_customer_sk").agg(
        F.count_distinct("ss_ticket_number").alias("visits"),
        F.coalesce(F.sum("ss_net_paid"), F.lit(0)).alias("net_paid"))
    out = per_customer.groupBy("visits").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("net_paid").alias("net_paid"))
    return out.select(F.col("visits").cast("bigint"), "customers", F.col("net_paid").cast("double"))


def coupon_and_discount_by_store(spark: SparkSession, tables_dir: str, start: int = DEFAULT_START,
                                 end: int = DEFAULT_END) -> DataFrame:
    """Per store: lines, total coupons, total discounts and total net paid."""
    rows = _sales(spark, tables_dir, start, end, ["ss_store_sk"])
    out = rows.groupBy(F.col("ss_store_sk").alias("store_sk")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("ss_coupon_amt").cast("double").alias("coupon_amt"),
        F.sum("ss_ext_discount_amt").cast("double").alias("discount_amt"),
        F.sum("ss_net_paid").cast("double").alias("net_paid"))
    return out


def promotion_share_by_store(spark: SparkSession, tables_dir: str, start: int = DEFAULT_START,
                             end: int = DEFAULT_END) -> DataFrame:
    """Per store: net paid, the part sold under a promotion, and its share."""
    rows = _sales(spark, tables_dir, start, end, ["ss_store_sk", "ss_net_paid"])
    promo = F.when(F.col("ss_promo_sk").isNotNull(), F.col("ss_net_paid")).otherwise(F.lit(0))
    out = rows.groupBy(F.col("ss_store_sk").alias("store_sk")).agg(
        F.sum("ss_net_paid").alias("net_paid"), F.sum(promo).alias("promo_net_paid"))
    return out.select("store_sk", F.col("net_paid").cast("double"),
                      F.col("promo_net_paid").cast("double"),
                      _ratio("promo_net_paid", "net_paid").alias("promo_share"))


def store_customer_counts(spark: SparkSession, tables_dir: str, start: int = DEFAULT_START,
                          end: int = DEFAULT_END) -> DataFrame:
    """Per store: exact distinct customers, distinct tickets and rows.

    Spark first aggregates on (store, customer) and (store, ticket), so a hot
    store's distinct values spread over many tasks before they are counted.
    """
    rows = _sales(spark, tables_dir, start, end, ["ss_store_sk"])
    return rows.groupBy(F.col("ss_store_sk").alias("store_sk")).agg(
        F.count_distinct("ss_customer_sk").alias("customers"),
        F.count_distinct("ss_ticket_number").alias("tickets"),
        F.count(F.lit(1)).alias("rows"))


def store_share_of_net_paid(spark: SparkSession, tables_dir: str, start: int = DEFAULT_START,
                            end: int = DEFAULT_END) -> DataFrame:
    """Each store's total net paid and its share of the total over all stores.

    The grand total is a scalar subquery over the per-store totals, so no
    row is gathered into one task and nothing is joined.
    """
    totals = store_net_paid_totals(tables.store_sales(spark, tables_dir), start, end)
    grand = totals.select(F.nullif(F.sum("net_paid").cast("double"), F.lit(0.0))).scalar()
    share = F.col("net_paid").cast("double") / grand
    return totals.select("store_sk", F.col("net_paid").cast("double"), share.alias("share"))


def net_paid_per_floor_space(spark: SparkSession, tables_dir: str, start: int = DEFAULT_START,
                             end: int = DEFAULT_END) -> DataFrame:
    """Net paid per square foot of each selling store with a known floor space."""
    totals = store_net_paid_totals(tables.store_sales(spark, tables_dir), start, end).where(
        F.col("net_paid") > 0)
    floors = floor_space_per_key(tables.store(spark, tables_dir)).where(F.col("floor_space") > 0)
    joined = totals.join(floors, "store_sk")
    return joined.select("store_sk", F.col("net_paid").cast("double"), "floor_space",
                         (F.col("net_paid").cast("double") / F.col("floor_space")).alias("net_paid_per_sqft"))


def top_stores_by_net_profit(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K,
                             start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    """Stores by total net profit, then key as text; rank from 1."""
    rows = _sales(spark, tables_dir, start, end, ["ss_store_sk", "ss_net_profit"])
    totals = rows.groupBy(F.col("ss_store_sk").alias("store_sk")).agg(
        F.sum("ss_net_profit").alias("net_profit"))
    ranked = with_position(totals, [F.col("net_profit").desc(), key_text("store_sk").asc()], k)
    return ranked.select("rank", "store_sk", F.col("net_profit").cast("double"))


def top_customers_by_net_paid(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K,
                              start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    """Customers by total net paid across stores, with their ticket counts; rank from 1."""
    rows = _sales(spark, tables_dir, start, end, ["ss_customer_sk", "ss_net_paid"])
    totals = rows.groupBy(F.col("ss_customer_sk").alias("customer_sk")).agg(
        F.sum("ss_net_paid").alias("net_paid"), F.count_distinct("ss_ticket_number").alias("tickets"))
    ranked = with_position(totals, [F.col("net_paid").desc(), F.col("customer_sk").asc()], k)
    return ranked.select("rank", "customer_sk", F.col("net_paid").cast("double"), "tickets")


def top_items_per_store(spark: SparkSession, tables_dir: str, k: int = 5, start: int = DEFAULT_START,
                        end: int = DEFAULT_END) -> DataFrame:
    """For each store, the k items with the largest total quantity."""
    rows = _sales(spark, tables_dir, start, end, ["ss_store_sk", "ss_quantity"])
    totals = rows.groupBy(F.col("ss_store_sk").alias("store_sk"), F.col("ss_item_sk").alias("item_sk")).agg(
        F.sum("ss_quantity").cast("bigint").alias("quantity"))
    top = top_k_per_group(totals, "store_sk", [F.col("quantity").desc(), key_text("item_sk").asc()], k)
    return top.select("store_sk", "rank", "item_sk", "quantity")


def top_days_per_store(spark: SparkSession, tables_dir: str, k: int = 3, start: int = DEFAULT_START,
                       end: int = DEFAULT_END) -> DataFrame:
    """For each store, the k sale days with the largest total net paid."""
    rows = _sales(spark, tables_dir, start, end, ["ss_store_sk", "ss_net_paid"])
    totals = rows.groupBy(F.col("ss_store_sk").alias("store_sk"),
                          F.col("ss_sold_date_sk").alias("date_sk")).agg(F.sum("ss_net_paid").alias("net_paid"))
    top = top_k_per_group(totals, "store_sk", [F.col("net_paid").desc(), F.col("date_sk").asc()], k)
    return top.select("store_sk", "rank", "date_sk", F.col("net_paid").cast("double"))


def store_locations(store_rows: DataFrame) -> DataFrame:
    """store_sk, state, city: the greatest (state, city) pair of each key's rows with a state."""
    located = store_rows.where(F.col("s_store_sk").isNotNull() & F.col("s_state").isNotNull())
    best = located.groupBy(F.col("s_store_sk").alias("store_sk")).agg(
        F.max(F.struct("s_state", "s_city")).alias("_place"))
    return best.select("store_sk", F.col("_place.s_state").alias("state"), F.col("_place.s_city").alias("city"))


def net_paid_by_state_and_city(spark: SparkSession, tables_dir: str, start: int = DEFAULT_START,
                               end: int = DEFAULT_END) -> DataFrame:
    """Net paid by (state, city), by state, and in total (levels 2, 1, 0).

    Sales are summed per store first; the rollup then runs over one row per
    store rather than over the lines.
    """
    totals = store_net_paid_totals(tables.store_sales(spark, tables_dir), start, end)
    placed = totals.join(store_locations(tables.store(spark, tables_dir)), "store_sk", "left")
    rolled = placed.rollup("state", "city").agg(F.sum("net_paid").alias("net_paid"),
                                                 F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, 2).when(F.col("_gid") == 1, 1).otherwise(0)
    return rolled.select(level.cast("int").alias("level"), "state", "city", F.col("net_paid").cast("double"))


def rank_stores_within_state(spark: SparkSession, tables_dir: str, start: int = DEFAULT_START,
                             end: int = DEFAULT_END) -> DataFrame:
    """Each located store's rank by total net paid within its state (ties share a rank).

    The ranking is range-partitioned, so a state with a great many stores is
    ranked by several tasks.
    """
    totals = store_net_paid_totals(tables.store_sales(spark, tables_dir), start, end)
    placed = totals.join(store_locations(tables.store(spark, tables_dir)), "store_sk")
    ranked = rank_within(placed.select("state", "store_sk", "net_paid"), "state", "net_paid")
    return ranked.select("state", "store_sk", F.col("net_paid").cast("double"), "rank")


def store_period_cube(spark: SparkSession, tables_dir: str, start: int = DEFAULT_START,
                      end: int = DEFAULT_END) -> DataFrame:
    """Net paid and lines by store and period, by each alone, and in total.

    The cube runs over per-(store, period) partial sums, not over the lines.
    """
    rows = _sales(spark, tables_dir, start, end, ["ss_store_sk", "ss_net_paid"])
    base = rows.groupBy(F.col("ss_store_sk").alias("store_sk"), period_of("ss_sold_date_sk").alias("period")).agg(
        F.sum("ss_net_paid").alias("net_paid"), F.count(F.lit(1)).alias("lines"))
    cubed = base.cube("store_sk", "period").agg(
        F.sum("net_paid").alias("net_paid"), F.sum("lines").alias("lines"),
        F.grouping("store_sk").alias("_gs"), F.grouping("period").alias("_gp"))
    return cubed.select((F.col("_gs") == 0).alias("by_store"), (F.col("_gp") == 0).alias("by_period"),
                        "store_sk", "period", F.col("net_paid").cast("double"),
                        F.col("lines").cast("bigint"))
