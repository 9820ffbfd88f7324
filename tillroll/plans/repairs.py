"""Missing fields of sales rows, filled from the same ticket and the same line."""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.session import saved, scratch_path
from tillroll.sources import tables
from tillroll.sources.sinks import write_parquet

#: Columns in which all lines of a ticket agree.
TICKET_COLUMNS = ("ss_sold_date_sk", "ss_sold_time_sk", "ss_customer_sk", "ss_cdemo_sk", "ss_hdemo_sk", "ss_addr_sk",
                  "ss_store_sk")
TICKET = "ss_ticket_number"


def _or_computed(name: str, computed: Column) -> Column:
    """The column, or where it is null the computed amount if that fits the column."""
    return F.coalesce(name, computed.try_cast(schemas.MONEY))


def repair(sales: DataFrame) -> DataFrame:
    """Every row of `sales` with its gaps filled as far as they are certain, and `filled`: how many were.

    A ticket's date, time, buyer and store come from its other rows where those agree; where
    they disagree, the gap stays.  Net paid follows from the line's other amounts.  Values that
    are there never change, and repairing repaired rows fills nothing more.

    Only rows with a gap are joined to what their ticket's rows agree on.  That is one small row
    per ticket, saved first: adaptive execution splits the rows of a very large ticket over many
    tasks only where both sides of the join come straight from a shuffle.
    """
    gap = reduce(or_, [F.col(c).isNull() for c in TICKET_COLUMNS])
    agreed = saved(sales.groupBy(TICKET).agg(
        F.bool_or(gap).alias("_gap"),
        *[F.when(F.min(c) == F.max(c), F.min(c)).alias(f"_{c}") for c in TICKET_COLUMNS]).where("_gap").drop("_gap"),
        "agreed-tickets")
    joined = sales.where(gap).join(agreed, TICKET, "left")
    ticket_filled = joined.select(
        *[F.coalesce(c, f"_{c}").alias(c) if c in TICKET_COLUMNS else F.col(c) for c in sales.columns],
        reduce(add, [(F.col(c).isNull() & F.col(f"_{c}").isNotNull()).cast("int") for c in TICKET_COLUMNS])
        .alias("_filled"))
    rows = sales.where(~gap).withColumn("_filled", F.lit(0)).unionByName(ticket_filled)

    missing = F.col("ss_net_paid").isNull().cast("int") + F.col("ss_net_paid_inc_tax").isNull().cast("int")
    return (rows.withColumn("_missing", missing)
            .withColumn("ss_net_paid",
                        _or_computed("ss_net_paid", F.col("ss_ext_sales_price") - F.col("ss_coupon_amt")))
            .withColumn("ss_net_paid_inc_tax",
                        _or_computed("ss_net_paid_inc_tax", F.col("ss_net_paid") + F.col("ss_ext_tax")))
            .select(*sales.columns, (F.col("_filled") + F.col("_missing") - missing).alias("filled")))


def write_repaired_sales(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write the repaired sales as a new table; fails when `out_path` exists."""
    sales = tables.store_sales(spark, tables_dir).select(*schemas.STORE_SALES_NAMES)
    write_parquet(repair(sales), out_path)


def repair_missing_sales_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales table with missing dates, stores, buyers and amounts filled, written and read back."""
    path = scratch_path(spark, "repaired-sales")
    write_repaired_sales(spark, tables_dir, path)
    return spark.read.parquet(path)
