"""Merging each load day's sales files into saved totals per store and sale date.

The saved state lives under one folder:

    totals/version=<n>/span=<n>/        totals per (store_sk, date_sk) of one 30-day
                                        span, as rewritten by merge n
    files/version=<n>/                  the delivered files merge n read, with their load day
    manifest/                           rows (load_day, span, version): the load days
                                        merge n added and the spans it rewrote
    rejected/version=<n>/               lines set aside by merge n

A merge reads the files not yet recorded, those that came late on a merged day
included, and sums their lines per (store, date).  Only the sale spans those sums touch are rewritten: each such span's
latest totals plus the new sums, with one grouped sum, as version n.  The
current table is the latest version of every span.  The manifest append
comes last and is a single write, so a merge stopped halfway leaves only an
unreferenced folder and is simply redone.  Running a recorded load day again
changes nothing, and lines of recorded files are not parsed again.  A run costs in proportion to the spans it touches, not to
the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll import schemas
from tillroll.functions.dates import load_day
from tillroll.functions.text import parse_integer, parse_money, with_fields
from tillroll.session import path_exists, scratch_path
from tillroll.sources import tables


def _parse(lines: DataFrame) -> DataFrame:
    staged = with_fields(lines, {"_d": schemas.SALE_DATE, "_s": schemas.STORE, "_m": schemas.NET_PAID},
                         ["file", "pos", "line"])
    texts = [F.col("_d"), F.col("_s"), F.col("_m")]
    date, store, paid = parse_integer(texts[0]), parse_integer(texts[1]), parse_money(texts[2])
    present = texts[0].isNotNull() & texts[1].isNotNull() & texts[2].isNotNull()
    reason = (F.when(~present, F.lit(None)).when(date.isNull(), F.lit("unparsable sale date"))
              .when(store.isNull(), F.lit("unparsable store_sk")).when(paid.isNull(), F.lit("unparsable net_paid")))
    return staged.select("file", "pos", "line",
                        store.alias("store_sk"), date.alias("date_sk"), paid.alias("net_paid"),
                        reason.alias("reason"), (present & reason.isNull()).alias("counted"))


_MANIFEST_SCHEMA = "load_day date, span bigint, version int"


def _manifest(spark: SparkSession, state_dir: str) -> DataFrame | None:
    path = f"{state_dir}/manifest"
    return spark.read.parquet(path) if path_exists(spark, path) else None


def latest_version(spark: SparkSession, state_dir: str) -> int:
    manifest = _manifest(spark, state_dir)
    if manifest is None:
        return 0
    return int(manifest.select(F.max("version")).first()[0] or 0)


def _span_of(date_sk: str) -> F.Column:
    """The 30-day span of a sale date; any 64-bit date has one."""
    return F.expr(f"{date_sk} div 30")


def saved_totals(spark: SparkSession, state_dir: str, spans: list[int] | None = None) -> DataFrame | None:
    """store_sk, date_sk, net_paid, lines: the latest totals of every span (or of `spans`).

    The span-to-version map is one small row per span, so only the folders
    holding current totals are listed and read.
    """
    manifest = _manifest(spark, state_dir)
    if manifest is None:
        return None
    current = manifest.where(F.col("span").isNotNull()).groupBy("span").agg(F.max("version").alias("version"))
    if spans is not None:
        current = current.where(F.col("span").isin(spans))
    paths = [f"{state_dir}/totals/version={r.version}/span={r.span}" for r in current.collect()]
    if not paths:
        return spark.createDataFrame([], "store_sk bigint, date_sk bigint, net_paid decimal(28,2), lines bigint")
    read = spark.read.option("basePath", f"{state_dir}/totals").parquet(*paths)
    return read.select("store_sk", "date_sk", "net_paid", "lines")


def files_to_merge(spark: SparkSession, lines: DataFrame, state_dir: str, through=None) -> DataFrame:
    """_day, _file: delivered files that no finished merge has read, up to load day `through`."""
    arrived = (lines.select(load_day("loaded_at").alias("_day"), F.col("file").alias("_file"))
               .where(F.col("_day").isNotNull()).distinct())
    if through is not None:
        arrived = arrived.where(F.col("_day") <= F.lit(through))
    version = latest_version(spark, state_dir)
    if version:
        done = spark.read.parquet(f"{state_dir}/files").where(F.col("version") <= version)
        arrived = arrived.join(done, arrived["_day"].eqNullSafe(done["load_day"])
                               & arrived["_file"].eqNullSafe(done["file"]), "left_anti")
    return arrived


def merge_load_days(spark: SparkSession, lines: DataFrame, state_dir: str, through=None) -> int:
    """Merge every unrecorded file (of load days up to `through`, a date, if given).

    Returns the number of load days that had such files.
    """
    files = files_to_merge(spark, lines, state_dir, through).checkpoint()
    days = files.select(F.col("_day").alias("load_day")).distinct()
    count = days.count()
    if count == 0:
        return 0
    version = latest_version(spark, state_dir) + 1
    todo = _parse(lines.join(files, load_day("loaded_at").eqNullSafe(F.col("_day"))
                             & F.col("file").eqNullSafe(F.col("_file")), "left_semi"))
    delta = (todo.where("counted").groupBy("store_sk", "date_sk")
             .agg(F.sum("net_paid").alias("net_paid"), F.count(F.lit(1)).alias("lines"))).checkpoint()
    spans = [r.span for r in delta.select(_span_of("date_sk").alias("span")).distinct().collect()]
    previous = saved_totals(spark, state_dir, spans)
    merged = delta if previous is None else previous.unionByName(delta)
    merged = (merged.groupBy("store_sk", "date_sk")
              .agg(F.sum("net_paid").cast("decimal(28,2)").alias("net_paid"),
                   F.sum("lines").cast("bigint").alias("lines"))
              .withColumn("span", _span_of("date_sk")))
    merged.write.mode("overwrite").partitionBy("span").parquet(f"{state_dir}/totals/version={version}")
    (todo.where(F.col("reason").isNotNull()).select("file", "pos", "line", "reason")
     .write.mode("overwrite").parquet(f"{state_dir}/rejected/version={version}"))
    (files.select(F.col("_day").alias("load_day"), F.col("_file").alias("file"))
     .write.mode("overwrite").parquet(f"{state_dir}/files/version={version}"))
    recorded = days.select("load_day", F.lit(None).cast("bigint").alias("span"), F.lit(version).alias("version"))
    rewritten = spark.createDataFrame([(None, m, version) for m in spans], _MANIFEST_SCHEMA)
    recorded.unionByName(rewritten).coalesce(1).write.mode("append").parquet(f"{state_dir}/manifest")
    return count


def merge_daily_totals_by_load_day(spark: SparkSession, tables_dir: str, runs: int = 3) -> DataFrame:
    """Totals per store and sale date after merging every load day in order.

    The load days are merged in `runs` successive runs (earliest days first)
    and the last run is repeated, which must change nothing.
    """
    lines = tables.store_sales_text(spark, tables_dir)
    state_dir = scratch_path(spark, "load-day-totals")
    bounds = (lines.select(load_day("loaded_at").alias("d"))
              .agg(F.percentile_approx(F.unix_date("d"), [i / runs for i in range(1, runs)]).alias("q"))
              .first()["q"]) if runs > 1 else []
    for bound in bounds:
        merge_load_days(spark, lines, state_dir, through=_date_of_unix_day(int(bound)))
    merge_load_days(spark, lines, state_dir)
    merge_load_days(spark, lines, state_dir)
    totals = saved_totals(spark, state_dir)
    if totals is None:
        return spark.createDataFrame([], "store_sk bigint, date_sk bigint, net_paid double, lines bigint")
    return totals.select("store_sk", "date_sk", F.col("net_paid").cast("double"), "lines")


def _date_of_unix_day(days: int):
    import datetime
    return datetime.date(1970, 1, 1) + datetime.timedelta(days=days)
