"""A reporting table built up from delivered sales files, safe to run again.

Each run adds the files that are not in the table yet and leaves out those that repeat an
earlier file.  A run writes its rows to a folder of its own, split by sale month, and only
then lists its files in the manifest beside the table.  A run that stopped halfway leaves a
folder that no reader looks at, so it can simply be repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.constants import UNIX_EPOCH_DAY_KEY
from tillroll.functions.text import is_blank, parse_integer, parse_money, with_fields
from tillroll.plans.quality import resent
from tillroll.session import path_exists, saved, scratch_path
from tillroll.sources import tables
from tillroll.sources.sinks import write_parquet

#: Fields of a sales line that the table keeps, with their types.
FIELDS = {"date_sk": (schemas.SALE_DATE, T.IntegerType()), "item_sk": (schemas.ITEM, T.LongType()),
          "customer_sk": (schemas.CUSTOMER, T.LongType()), "store_sk": (schemas.STORE, T.LongType()),
          "ticket_number": (schemas.TICKET, T.LongType()), "quantity": (schemas.QUANTITY, T.IntegerType()),
          "net_paid": (schemas.NET_PAID, T.DecimalType(7, 2))}
REQUIRED = ("item_sk", "ticket_number")
LEAST_FIELDS = 23

ROWS = ("file string, pos bigint, sale_date date, store_sk bigint, state string, floor_space bigint, item_sk bigint, "
        "customer_sk bigint, ticket_number bigint, quantity int, net_paid decimal(7,2)")
REJECTED = "file string, pos bigint, line string, reason string"


def _parse(name: str, dtype: T.DataType) -> Column:
    text = F.col(f"_{name}")
    return parse_money(text, dtype) if isinstance(dtype, T.DecimalType) else parse_integer(text, dtype)


def read_delivered(lines: DataFrame) -> DataFrame:
    """Typed fields of each line that isn't blank, with `reason` where it can't be used."""
    places = {f"_{name}": place for name, (place, _) in FIELDS.items()}
    texts = with_fields(lines.where(~is_blank("line")), places, ["file", "pos", "line"])
    parsed = texts.select("*", *(_parse(n, dtype).alias(n) for n, (_, dtype) in FIELDS.items()))
    epoch = F.lit("1970-01-01").cast("date")
    possible = F.col("date_sk") > UNIX_EPOCH_DAY_KEY - 2 ** 31  # others are before the first date there is
    parsed = parsed.withColumn("date_sk", F.when(possible, F.col("date_sk")))
    reason = F.when(F.col("_pieces") < LEAST_FIELDS, F.lit("short line"))
    for name in FIELDS:
        reason = reason.when(F.col(f"_{name}").isNotNull() & F.col(name).isNull(), F.lit(f"bad {name}"))
        if name in REQUIRED:
            reason = reason.when(F.col(name).isNull(), F.lit(f"no {name}"))
    return parsed.select("file", "pos", "line", *FIELDS, reason.alias("reason"),
                         F.date_add(epoch, F.col("date_sk") - UNIX_EPOCH_DAY_KEY).alias("sale_date"))


def store_attributes(stores: DataFrame) -> DataFrame:
    """One row per store key: the greatest state (as text) and floor space among its rows."""
    return (stores.where("s_store_sk is not null").groupBy(F.col("s_store_sk").alias("store_sk"))
            .agg(F.max("s_state").alias("state"), F.max("s_floor_space").alias("floor_space")))


def add_deliveries(spark: SparkSession, lines: DataFrame, stores: DataFrame, table_path: str) -> int:
    """Add the files of `lines` that are new to the table; returns how many.

    `lines` (file, pos, loaded_at, line) holds everything delivered so far, so that a file
    sent again under another name is known by its content.  Rejected lines go to
    `<table_path>_rejected`, the manifest to `<table_path>_files`.
    """
    manifest = f"{table_path}_files"
    new = lines.select("file").distinct().join(resent(lines).select("file"), "file", "left_anti")
    if path_exists(spark, manifest):
        new = new.join(spark.read.schema("file string, load string").parquet(manifest), "file", "left_anti")
    new = saved(new, "new-files")
    count = new.count()
    if count:
        load = uuid.uuid4().hex
        read = read_delivered(lines.join(new, "file", "left_semi"))
        good = read.where("reason is null").join(store_attributes(stores), "store_sk", "left")
        columns = [x.split()[0] for x in ROWS.split(", ")]
        by_month = good.select(*columns, F.date_format("sale_date", "yyyy-MM").alias("month"))
        write_parquet(by_month.hint("rebalance", "month"), f"{table_path}/load={load}", partition_by=["month"])
        write_parquet(read.where("reason is not null").select("file", "pos", "line", "reason"),
                      f"{table_path}_rejected/load={load}")
        write_parquet(new.select("file", F.lit(load).alias("load")).coalesce(1), manifest, mode="append")
    return count


def delivered_rows(spark: SparkSession, table_path: str, rejected: bool = False) -> DataFrame:
    """Rows of all finished runs, with `month` (yyyy-MM) as the folder they are in, or the rejected lines.

    A filter on `month` reads only that month's folders.
    """
    manifest = spark.read.schema("file string, load string").parquet(f"{table_path}_files")
    loads = [r.load for r in manifest.select("load").distinct().collect()]  # one per run
    if rejected:
        return spark.read.schema(REJECTED).parquet(*(f"{table_path}_rejected/load={x}" for x in loads))
    return (spark.read.schema(f"{ROWS}, month string").option("basePath", table_path)
            .parquet(*(f"{table_path}/load={x}" for x in loads)).drop("load"))


def build_reporting_table_from_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All delivered sales lines as a typed table with store attributes, written by month and read back."""
    path = scratch_path(spark, "reporting-table")
    add_deliveries(spark, tables.store_sales_text(spark, tables_dir), tables.store(spark, tables_dir), path)
    return delivered_rows(spark, path).drop("month")
