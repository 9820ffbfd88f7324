"""All four fixed reports from one read of the raw lines, with keys kept as written.

The typed reports read a key as a number, so a store `A12` is set aside and `04` is the
same store as `4`.  Here keys are text: every spelling is a key of its own.  Amounts may
have any form that a floating-point parser reads, such as `1e3`, and are summed exactly.

Each sales line gives one entry per report that it concerns.  Entries are summed by
report and key before they are shuffled; a rejected line travels in the same shuffle as
an entry that holds its place and the reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.constants import DEFAULT_END, DEFAULT_K, DEFAULT_START
from tillroll.functions.text import with_fields
from tillroll.plans.line_reports import MalformedLineError
from tillroll.session import path_exists, saved
from tillroll.sources import tables
from tillroll.sources.sinks import write_tsv
from tillroll.sources.text_files import read_text_lines

WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
AMOUNT = r"^[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*\z"
#: Amounts keep 12 decimals and have up to 26 digits before them.
EXACT = "decimal(38,12)"

#: Each summing report: field of the key, field of the value, and the value's name in reasons.
SUMS = {"stores": (schemas.STORE, schemas.NET_PAID, "net paid"),
        "items": (schemas.ITEM, schemas.QUANTITY, "quantity"),
        "days": (schemas.SALE_DATE, schemas.NET_PAID_INC_TAX, "net paid including tax")}
REPORTS = (*SUMS, "floor_space")


def _whole(text: Column, dtype: str) -> Column:
    return F.when(text.rlike(WHOLE_NUMBER), text.try_cast(dtype))


def _amount(text: Column) -> Column:
    return F.when(text.rlike(AMOUNT), F.trim(F.translate(text, "\t", " ")).try_cast(EXACT))


def _entry(report: str, key: Column, value: Column, reason: Column) -> Column:
    """An accepted entry has key and value, a rejected one its place and reason."""
    good = reason.isNull()
    return F.struct(F.lit(report).alias("report"), F.when(good, key).alias("key"), F.when(good, value).alias("value"),
                    reason.alias("reason"), *(F.when(~good, F.col(c)).alias(c) for c in ("file", "pos")))


def total_by_text_key(sales: DataFrame, start: int, end: int) -> DataFrame:
    """Exact totals and rejected lines of `sales` (file, pos, line).

    Columns: report (stores, items or days), key, total for totals; report, reason, file,
    pos for lines that a report rejects.  Lines without one of a report's fields, or out
    of the date range, do not concern it.
    """
    fields = {f"_f{i}": i for pair in SUMS.values() for i in pair[:2]}
    texts = with_fields(sales, fields, ["file", "pos"])
    values = {i: _whole(F.col(f"_f{i}"), "int").cast(EXACT) if name == "quantity" else _amount(F.col(f"_f{i}"))
              for _, i, name in SUMS.values()}
    parsed = texts.select("*", _whole(F.col(f"_f{schemas.SALE_DATE}"), "int").alias("_date"),
                          *(v.alias(f"_v{i}") for i, v in values.items()))
    entries = []
    for report, (key, value, name) in SUMS.items():
        reason = (F.when(F.col("_date").isNull(), F.lit("unparsable sale date"))
                  .when(F.col(f"_v{value}").isNull(), F.lit(f"unparsable {name}")))
        concerned = (F.col(f"_f{schemas.SALE_DATE}").isNotNull() & F.col(f"_f{key}").isNotNull()
                     & F.col(f"_f{value}").isNotNull() & F.coalesce(F.col("_date").between(start, end), F.lit(True)))
        entries.append(F.when(concerned, _entry(report, F.col(f"_f{key}"), F.col(f"_v{value}"), reason)))
    return (parsed.select(F.explode(F.array(*entries)).alias("e")).where("e is not null").select("e.*")
            .groupBy("report", "key", "reason", "file", "pos").agg(F.sum("value").alias("total")))


def floor_space_by_text_key(stores: DataFrame) -> DataFrame:
    """The greatest floor space of each store key as written, and rejected store lines."""
    texts = with_fields(stores, {"_key": schemas.STORE_KEY, "_floor": schemas.FLOOR_SPACE}, ["file", "pos"])
    parsed = (texts.where("_key is not null and _floor is not null")
              .select("*", _whole(F.col("_floor"), "bigint").alias("_v")))
    reason = F.when(F.col("_v").isNull(), F.lit("unparsable floor space"))
    return (parsed.select(_entry("floor_space", F.col("_key"), F.col("_v"), reason).alias("e")).select("e.*")
            .groupBy("report", "key", "reason", "file", "pos").agg(F.max("value").alias("floor_space")))


def rank_reports(totals: DataFrame, floors: DataFrame, k: int) -> DataFrame:
    """The first k rows of every report: report, rank, key, total, floor_space.

    `stores`, `items` and `days` hold each distinct total once, with its greatest key.
    `floor_space` holds stores with a positive total, the largest first.
    """
    totals = totals.where("reason is null").select("report", "key", "total")
    once = totals.groupBy("report", "total").agg(F.max("key").alias("key"))
    beside = (totals.where("report = 'stores' and total > 0")
              .join(floors.where("reason is null").select("key", "floor_space"), "key", "left")
              .select(F.lit("floor_space").alias("report"), "key", "total",
                      F.coalesce("floor_space", F.lit(0).cast("bigint")).alias("floor_space")))
    rows = once.withColumn("floor_space", F.lit(None).cast("bigint")).unionByName(beside)
    order = Window.partitionBy("report").orderBy(F.desc("floor_space"), F.desc("total"), "key")
    return (rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("report", "rank", "key", F.col("total").cast("double").alias("total"), "floor_space"))


def rejected_lines(totals: DataFrame, floors: DataFrame) -> DataFrame:
    """report, file, pos, reason of every line that a report set aside."""
    bad = totals.where("reason is not null").select("report", "file", "pos", "reason")
    of_floor_space = bad.where("report = 'stores'").withColumn("report", F.lit("floor_space"))
    return bad.unionByName(of_floor_space).unionByName(
        floors.where("reason is not null").select("report", "file", "pos", "reason"))


def run_all_reports(spark: SparkSession, k: int, start: int, end: int, sales_path: str, store_path: str,
                    out_dir: str, strict: bool = False) -> DataFrame:
    """All four reports over text files, written under `out_dir`, which must not exist.

    Writes ranking/<report>/ (key, total and, for floor_space, the floor space, in rank
    order) and rejected/ (report, file, position, reason).  With `strict`, the first
    rejected line stops the run before anything is written.
    """
    if path_exists(spark, out_dir):
        raise FileExistsError(f"output folder already exists: {out_dir}")
    totals = saved(total_by_text_key(read_text_lines(spark, sales_path), start, end), "text-key-totals")
    floors = saved(floor_space_by_text_key(read_text_lines(spark, store_path)), "text-key-floors")
    rejected = rejected_lines(totals, floors)
    if strict:
        first = rejected.orderBy("file", "pos", "report").first()
        if first is not None:
            raise MalformedLineError(f"{first.report}: {first.reason} in {first.file} at byte {first.pos}")
    ranking = saved(rank_reports(totals, floors, k), "text-key-ranking")
    write_tsv(rejected, f"{out_dir}/rejected")
    for report in REPORTS:
        columns = ["key", "total"] + ["floor_space"] * (report == "floor_space")
        write_tsv(ranking.where(F.col("report") == report).orderBy("rank").select(*columns),
                  f"{out_dir}/ranking/{report}", ordered=True)
    return ranking


def run_all_reports_with_text_keys(spark: SparkSession, tables_dir: str, k: int = DEFAULT_K, start: int = DEFAULT_START,
                                   end: int = DEFAULT_END) -> DataFrame:
    """The four reports over the delivered lines, with keys as written."""
    totals = saved(total_by_text_key(tables.store_sales_text(spark, tables_dir), start, end), "text-key-totals")
    return rank_reports(totals, floor_space_by_text_key(tables.store_text(spark, tables_dir)), k)
