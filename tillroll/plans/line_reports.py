"""The four fixed reports, computed from raw pipe-delimited lines.

Each report keeps the lines whose required fields are present, parses the
fields it needs, sums one measure per key over an inclusive date range and
ranks the totals:

* stores by net paid (fields 0, 7, 20), ties between stores collapsed;
* items by quantity (fields 0, 2, 10), ties collapsed;
* sale days by net paid including tax (fields 0, 21), ties collapsed;
* stores by floor space, then net paid, joined to the store lines.

A line whose date or key does not parse, or whose measure does not parse while
its date is in range, is rejected: it is left out of every sum and reported
with its file, position and reason.  Sums are exact decimals; money leaves as
double only at the end.

The plan is one scan, a partial aggregate, one shuffle of per-key rows and a
TakeOrderedAndProject; the floor-space report adds a join of two per-key
aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.constants import DEFAULT_END, DEFAULT_K, DEFAULT_START
from tillroll.functions.text import parse_integer, parse_money, with_fields
from tillroll.operators.filters import having_positive
from tillroll.operators.joins import join_with_defaults
from tillroll.operators.periods import with_period, write_by_period
from tillroll.operators.ranking import key_text, top_k_by, top_k_distinct_totals
from tillroll.plans.quality import fatal_sales_lines
from tillroll.session import path_exists, scratch_path
from tillroll.sources import tables
from tillroll.sources.saved_totals import read_saved_totals
from tillroll.sources.sinks import write_parquet, write_tsv
from tillroll.sources.text_files import read_text_lines


@dataclass(frozen=True)
class LineMeasure:
    """Which fields of a sales line a report sums, and under which names."""

    key_field: int | None  # None: the sale date itself is the key
    measure_field: int
    money: bool  # money is an exact decimal, otherwise an integer of 32 bits
    key: str
    value: str


STORE_NET_PAID = LineMeasure(schemas.STORE, schemas.NET_PAID, True, "store_sk", "net_paid")
ITEM_QUANTITY = LineMeasure(schemas.ITEM, schemas.QUANTITY, False, "item_sk", "quantity")
DAY_NET_PAID_INC_TAX = LineMeasure(None, schemas.NET_PAID_INC_TAX, True, "date_sk", "net_paid_inc_tax")


def classify_sales_lines(lines: DataFrame, measure: LineMeasure, start: int, end: int,
                         keep: tuple[str, ...] = ("file", "pos", "line")) -> DataFrame:
    """Lines with their parsed key and measure, whether they count, and why not.

    Columns: those in `keep`, key, value, counted (boolean), reason (null
    unless rejected).  Lines lacking a required field are neither counted
    nor rejected.
    """
    indices = {"_d": schemas.SALE_DATE, "_v": measure.measure_field}
    if measure.key_field is not None:
        indices["_k"] = measure.key_field
    texts = with_fields(lines, indices, list(keep))
    date_text, value_text = F.col("_d"), F.col("_v")
    key_text_ = date_text if measure.key_field is None else F.col("_k")
    date = parse_integer(date_text)
    key = date if measure.key_field is None else parse_integer(key_text_)
    value = parse_money(value_text) if measure.money else parse_integer(value_text, T.IntegerType()).cast("bigint")
    present = date_text.isNotNull() & key_text_.isNotNull() & value_text.isNotNull()
    in_range = date.between(F.lit(start), F.lit(end))
    reason = (F.when(~present, F.lit(None))
              .when(date.isNull(), F.lit("unparsable sale date"))
              .when(key.isNull(), F.lit(f"unparsable {measure.key}"))
              .when(in_range & value.isNull(), F.lit(f"unparsable {measure.value}")))
    counted = F.coalesce(present & in_range & key.isNotNull() & value.isNotNull(), F.lit(False))
    return texts.select(*keep, key.alias("key"), value.alias("value"),
                        reason.alias("reason"), counted.alias("counted"))


def line_totals(lines: DataFrame, measure: LineMeasure, start: int, end: int) -> DataFrame:
    """Exact total of the measure per key over the counted lines."""
    counted = classify_sales_lines(lines, measure, start, end).where("counted")
    return counted.groupBy(F.col("key").alias(measure.key)).agg(F.sum("value").alias(measure.value))


def rejected_sales_lines(lines: DataFrame, measure: LineMeasure, start: int, end: int) -> DataFrame:
    """Lines a report rejects: file, pos, line, reason."""
    return (classify_sales_lines(lines, measure, start, end)
            .where(F.col("reason").isNotNull()).select("file", "pos", "line", "reason"))


def rank_line_totals(lines: DataFrame, measure: LineMeasure, k: int, start: int, end: int) -> DataFrame:
    """The k largest distinct totals with the greatest key (as text) of each."""
    totals = line_totals(lines, measure, start, end)
    return _as_output(top_k_distinct_totals(totals, measure.key, measure.value, k), measure)


def _as_output(df: DataFrame, measure: LineMeasure) -> DataFrame:
    value = F.col(measure.value).cast("double" if measure.money else "bigint")
    return df.select(F.col(measure.key).cast("bigint").alias(measure.key), value.alias(measure.value))


# -- store lines and the floor-space report ---------------------------------

def classify_store_lines(store_lines: DataFrame) -> DataFrame:
    """Store lines with parsed key and floor space, read by position.

    A store name holding '|' shifts later fields; they are still read by
    position, as delivered.  Columns: file, pos, line, store_sk, floor_space,
    counted, reason.
    """
    texts = with_fields(store_lines, {"_k": schemas.STORE_KEY, "_f": schemas.FLOOR_SPACE}, ["file", "pos", "line"])
    key_text_, floor_text = F.col("_k"), F.col("_f")
    key = parse_integer(key_text_)
    floor = parse_integer(floor_text)
    present = key_text_.isNotNull() & floor_text.isNotNull()
    reason = (F.when(~present, F.lit(None))
              .when(key.isNull(), F.lit("unparsable store_sk"))
              .when(floor.isNull(), F.lit("unparsable floor_space")))
    return texts.select("file", "pos", "line", key.alias("store_sk"), floor.alias("floor_space"),
                              reason.alias("reason"),
                              F.coalesce(present & key.isNotNull() & floor.isNotNull(),
                                         F.lit(False)).alias("counted"))


def floor_space_per_store(store_lines: DataFrame) -> DataFrame:
    """One row per store key with its greatest floor space."""
    counted = classify_store_lines(store_lines).where("counted")
    return counted.groupBy("store_sk").agg(F.max("floor_space").alias("floor_space"))


def store_totals_beside_floor_space(sales_lines: DataFrame, store_lines: DataFrame,
                                    start: int, end: int) -> DataFrame:
    """Every store key from either side: exact net paid total and floor space, 0 when missing."""
    totals = line_totals(sales_lines, STORE_NET_PAID, start, end)
    floors = floor_space_per_store(store_lines)
    return join_with_defaults(totals, floors, "store_sk",
                              {"net_paid": F.lit(0).cast("decimal(28,2)"), "floor_space": 0})


def floor_space_order() -> list[Column]:
    """Floor space, then net paid, both descending, then the key as text."""
    return [F.col("floor_space").desc(), F.col("net_paid").desc(), key_text("store_sk").asc()]


def rank_by_floor_space(joined: DataFrame, k: int) -> DataFrame:
    """Stores with a positive total, by floor space, then total; the first k."""
    top = top_k_by(having_positive(joined, "net_paid"), floor_space_order(), k)
    return top.select(F.col("store_sk").cast("bigint"), F.col("net_paid").cast("double"),
                      F.col("floor_space").cast("bigint"))


# -- query functions over the delivered-lines tables --------------------------

def top_stores_by_net_paid(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K,
                           start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    """Stores ranked by total net paid from raw sales lines (ties collapsed)."""
    return rank_line_totals(tables.store_sales_text(spark, tables_dir), STORE_NET_PAID, k, start, end)


def top_items_by_quantity(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K,
                          start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    """Items ranked by total quantity from raw sales lines (ties collapsed)."""
    return rank_line_totals(tables.store_sales_text(spark, tables_dir), ITEM_QUANTITY, k, start, end)


def top_days_by_net_paid_inc_tax(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K,
                                 start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    """Sale days ranked by total net paid including tax from raw lines (ties collapsed)."""
    return rank_line_totals(tables.store_sales_text(spark, tables_dir), DAY_NET_PAID_INC_TAX,
                            k, start, end)


def top_stores_by_floor_space(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K,
                              start: int = DEFAULT_START, end: int = DEFAULT_END) -> DataFrame:
    """Selling stores by floor space, then net paid, from raw sales and store lines."""
    joined = store_totals_beside_floor_space(tables.store_sales_text(spark, tables_dir),
                                             tables.store_text(spark, tables_dir), start, end)
    return rank_by_floor_space(joined, k)


def daily_totals_by_period(lines: DataFrame, start: int, end: int) -> DataFrame:
    """Exact net paid including tax per sale day, with the day's sales period."""
    totals = line_totals(lines, DAY_NET_PAID_INC_TAX, start, end)
    days = totals.select(F.col("date_sk").cast("bigint"), F.col("net_paid_inc_tax").cast("double"))
    return with_period(days, "date_sk")


# -- jobs over text files --------------------------------------------------------

def _refuse_existing(spark: SparkSession, out_dir: str) -> None:
    if path_exists(spark, out_dir):
        raise FileExistsError(f"output folder already exists: {out_dir}")


class MalformedLineError(ValueError):
    """A line holds a number that strict parsing cannot read where the report needs it."""


def _fail_on_fatal(spark: SparkSession, sales: DataFrame, stores: DataFrame | None, report: str,
                   start: int, end: int) -> None:
    store_lines = stores if stores is not None else spark.createDataFrame([], "file string, pos bigint, line string")
    fatal = fatal_sales_lines(sales, store_lines, start, end).where(F.col("report") == F.lit(report))
    first = fatal.orderBy("file", "pos").first()
    if first is not None:
        raise MalformedLineError(f"{report}: unparsable number in {first.file} at byte {first.pos}")


_REPORT_NAMES = {STORE_NET_PAID: "stores", ITEM_QUANTITY: "items", DAY_NET_PAID_INC_TAX: "days"}


def run_line_report(spark: SparkSession, measure: LineMeasure, k: int, start: int, end: int,
                    input_path: str, out_dir: str, fail_on_malformed: bool = False) -> DataFrame:
    """Rank one measure from every text file under `input_path`.

    Writes under `out_dir` (which must not exist):
      totals/    the whole per-key aggregate, 'key<TAB>total'
      ranking/   the returned rows in rank order, one file
      rejected/  rejected lines: file, position, reason
    The ranking is computed from the saved totals, so a stopped run can resume
    with `rank_saved_totals` without rescanning the lines.  With
    `fail_on_malformed`, a line that strict number parsing cannot read where
    the report needs it stops the run before anything is written.
    """
    _refuse_existing(spark, out_dir)
    lines = read_text_lines(spark, input_path)
    if fail_on_malformed:
        _fail_on_fatal(spark, lines, None, _REPORT_NAMES[measure], start, end)
    unplaced = read_text_lines(spark, input_path, with_positions=False)
    write_tsv(line_totals(unplaced, measure, start, end), f"{out_dir}/totals")
    write_tsv(rejected_sales_lines(lines, measure, start, end).select("file", "pos", "reason"),
              f"{out_dir}/rejected")
    ranking = rank_saved_totals(spark, f"{out_dir}/totals", measure, k)
    write_tsv(ranking, f"{out_dir}/ranking", ordered=True)
    return ranking


def rank_saved_totals(spark: SparkSession, totals_path: str, measure: LineMeasure, k: int) -> DataFrame:
    """The ranking of a saved 'key<TAB>total' aggregate, without the lines."""
    total_type = "decimal(28,2)" if measure.money else "bigint"
    saved = read_saved_totals(spark, totals_path, measure.key, measure.value, total_type)
    return _as_output(top_k_distinct_totals(saved, measure.key, measure.value, k), measure)


def run_floor_space_report(spark: SparkSession, k: int, start: int, end: int, sales_path: str,
                           store_path: str, out_dir: str, fail_on_malformed: bool = False) -> DataFrame:
    """Rank selling stores by floor space from sales and store text files.

    Writes under `out_dir` (which must not exist):
      joined/    store, net paid, floor space for every key, stores without sales included
      ranking/   the first k rows in rank order, net paid before floor space
      rejected/  rejected sales and store lines: file, position, reason
    """
    _refuse_existing(spark, out_dir)
    sales = read_text_lines(spark, sales_path)
    stores = read_text_lines(spark, store_path)
    if fail_on_malformed:
        _fail_on_fatal(spark, sales, stores.drop("loaded_at"), "floor_space", start, end)
    unplaced = read_text_lines(spark, sales_path, with_positions=False)
    saved = scratch_path(spark, "floor-space-joined")
    write_parquet(store_totals_beside_floor_space(unplaced, stores, start, end), saved)
    joined = spark.read.parquet(saved)
    write_tsv(joined.select("store_sk", F.col("net_paid").cast("double"), "floor_space"),
              f"{out_dir}/joined")
    rejected = rejected_sales_lines(sales, STORE_NET_PAID, start, end).unionByName(
        classify_store_lines(stores).where(F.col("reason").isNotNull()).select("file", "pos", "line", "reason"))
    write_tsv(rejected.select("file", "pos", "reason"), f"{out_dir}/rejected")
    ranking = rank_by_floor_space(joined, k)
    write_tsv(ranking, f"{out_dir}/ranking", ordered=True)
    return ranking


def run_daily_totals_by_period(spark: SparkSession, start: int, end: int, input_path: str,
                               out_dir: str) -> DataFrame:
    """Write the daily totals as one folder per period (period=0 ... period=4).

    A later read filtered on `period` lists and reads only that period's folder.
    """
    _refuse_existing(spark, out_dir)
    lines = read_text_lines(spark, input_path, with_positions=False)
    totals = daily_totals_by_period(lines, start, end)
    write_by_period(totals, out_dir)
    return spark.read.schema(totals.schema).parquet(out_dir)
