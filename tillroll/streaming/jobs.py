"""Streaming loads and running totals over arriving raw sales files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll import schemas
from tillroll.constants import DEFAULT_END, DEFAULT_K, DEFAULT_START, UNIX_EPOCH_DAY_KEY
from tillroll.functions.dates import load_day
from tillroll.functions.text import (clean_line, field, is_blank, parse_integer, parse_money, split_fields,
                                     with_fields)
from tillroll.operators.ranking import top_k_distinct_totals
from tillroll.plans.ingest import type_sales_lines
from tillroll.plans.line_reports import STORE_NET_PAID, classify_sales_lines
from tillroll.sources.text_files import positions, scan_columns

TEXT_SCHEMA = "value string"
#: Size of new files that a micro-batch takes if their number is not given.
BATCH_BYTES = 256 << 20
#: A batch's files are listed by at most this many tasks; Spark's default is one for each file.
LISTING_TASKS = 64
_LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def arriving_lines(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream of the lines of files arriving under `landing_dir`.

    Columns: _path, file, _split, loaded_at (the file's modification time),
    line.  Files are taken oldest first, old ones are never ignored, whatever their age.
    A micro-batch takes `files_per_batch` files, or by default BATCH_BYTES of them: every
    batch lists the folder and runs a task per state partition, so many small files
    must not mean many batches.  For the same reason the session is set to list a
    batch's files with LISTING_TASKS tasks or fewer.
    """
    spark.conf.set(_LISTING, str(min(LISTING_TASKS, int(spark.conf.get(_LISTING)))))
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    raw = (spark.readStream.format("text").schema(TEXT_SCHEMA)
           .option("lineSep", "\n")
           .option(*limit)
           .option("maxFileAge", "3650000d")
           .load(landing_dir))
    return scan_columns(raw)


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _overwrite_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """Everything written by per-batch writers under `path`, with its batch_id."""
    return spark.read.parquet(path)


def latest_per_key(batches: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """For each key, the values written by the latest batch that changed it."""
    latest = batches.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


# -- typed load -------------------------------------------------------------------

def ingest_stream(spark: SparkSession, landing_dir: str, table_path: str, rejected_path: str,
                  checkpoint: str, files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Type arriving sales lines into the sales table, exactly once per line.

    Each micro-batch holds whole files; their lines get byte positions,
    are typed as in the batch loader, and are written to
    `<table_path>/batch_id=<id>` (good rows) and `<rejected_path>/batch_id=<id>`
    (file, pos, line, reason).
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        # Both writes read one positioned copy of the batch; a lost block is
        # recomputed from the batch's files.
        placed = positions(batch).persist()
        try:
            good, rejected = type_sales_lines(placed)
            _overwrite_batch(good, table_path, batch_id)
            _overwrite_batch(rejected, rejected_path, batch_id)
        finally:
            placed.unpersist()

    lines = arriving_lines(spark, landing_dir, files_per_batch)
    return _start(lines.writeStream.foreachBatch(load), checkpoint, available_now)


def loaded_sales(spark: SparkSession, table_path: str) -> DataFrame:
    """The typed sales rows loaded so far."""
    return read_batches(spark, table_path).select(*schemas.STORE_SALES_NAMES, "file", "pos", "loaded_at")


# -- running totals ----------------------------------------------------------------

def _day_totals_lines(lines: DataFrame) -> DataFrame:
    texts = with_fields(lines, {"_d": schemas.SALE_DATE, "_v": schemas.NET_PAID_INC_TAX}, ["file", "line"])
    date_text, value_text = F.col("_d"), F.col("_v")
    date = parse_integer(date_text)
    value = parse_money(value_text)
    present = date_text.isNotNull() & value_text.isNotNull()
    reason = F.when(present & date.isNull(), F.lit("unparsable sale date")).when(
        present & value.isNull(), F.lit("unparsable net_paid_inc_tax"))
    return texts.select("file", "line", date.alias("date_sk"), value.alias("value"), reason.alias("reason"),
                        (present & date.isNotNull() & value.isNotNull()).alias("counted"))


def daily_totals_stream(spark: SparkSession, landing_dir: str, updates_path: str, rejected_path: str,
                        checkpoint: str, files_per_batch: int | None = None,
                        available_now: bool = True) -> list[StreamingQuery]:
    """Per-day totals of net paid including tax, kept up to date as files arrive.

    Two queries share the source: a stateful aggregation whose changed totals
    are written after each batch to `<updates_path>/batch_id=<id>`, and the
    unparsable lines, appended by the file sink to `rejected_path`.
    """
    parsed = _day_totals_lines(arriving_lines(spark, landing_dir, files_per_batch))
    totals = (parsed.where("counted").groupBy("date_sk")
              .agg(F.sum("value").alias("net_paid_inc_tax")))
    changes = totals.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: _overwrite_batch(batch, updates_path, batch_id))
    rejects = (parsed.where(F.col("reason").isNotNull()).select("file", "line", "reason")
               .writeStream.format("parquet").option("path", rejected_path))
    return [_start(changes, f"{checkpoint}/totals", available_now),
            _start(rejects, f"{checkpoint}/rejected", available_now)]


def current_daily_totals(spark: SparkSession, updates_path: str) -> DataFrame:
    """date_sk, net_paid_inc_tax (double) as of the last processed batch."""
    latest = latest_per_key(read_batches(spark, updates_path), ["date_sk"], ["net_paid_inc_tax"])
    return latest.select(F.col("date_sk").cast("bigint"), F.col("net_paid_inc_tax").cast("double"))


def top_stores_stream(spark: SparkSession, landing_dir: str, rankings_path: str, checkpoint: str,
                      k: int = DEFAULT_K, start: int = DEFAULT_START, end: int = DEFAULT_END,
                      files_per_batch: int | None = None, available_now: bool = True,
                      rejected_path: str | None = None) -> list[StreamingQuery]:
    """The store ranking by net paid, republished after each batch of files.

    Store totals are streaming state (one row per store); after each batch
    the whole state is ranked and the ranking written to
    `<rankings_path>/batch_id=<id>`.  Unparsable lines go, with their reason,
    to `rejected_path` (default: beside the rankings) through the file sink.
    """
    lines = arriving_lines(spark, landing_dir, files_per_batch)
    classified = classify_sales_lines(lines.withColumn("pos", F.lit(None).cast("bigint")),
                                      STORE_NET_PAID, start, end)
    totals = (classified.where("counted").groupBy(F.col("key").alias("store_sk"))
              .agg(F.sum("value").alias("net_paid")))

    def publish(state: DataFrame, batch_id: int) -> None:
        ranking = top_k_distinct_totals(state, "store_sk", "net_paid", k)
        _overwrite_batch(ranking.select("store_sk", F.col("net_paid").cast("double")), rankings_path, batch_id)

    rejects = (classified.where(F.col("reason").isNotNull()).select("file", "line", "reason")
               .writeStream.format("parquet").option("path", rejected_path or f"{rankings_path}_rejected"))
    return [_start(totals.writeStream.outputMode("complete").foreachBatch(publish), checkpoint, available_now),
            _start(rejects, f"{checkpoint}_rejected", available_now)]


def current_ranking(spark: SparkSession, rankings_path: str) -> DataFrame:
    """The ranking published by the last processed batch."""
    batches = read_batches(spark, rankings_path)
    last = batches.select(F.max("batch_id")).scalar()
    return batches.where(F.col("batch_id") == last).select("store_sk", "net_paid")


# -- distinct lines ----------------------------------------------------------------

_OFFSET_SCHEMA = "_path string, file string, _split long, loaded_at timestamp, line string, _bytes long, _offset long"


def _offsets_in_split(batches):
    """Byte offset of each line from the start of its input split's first line.

    A file scan hands each task whole splits, line by line in file order, so
    a running sum of line lengths per (path, split) run gives the offsets.
    """
    carry_key, carry = None, 0
    for pdf in batches:
        if pdf.empty:
            yield pdf.assign(_offset=pdf["_bytes"])
            continue
        key = pdf["_path"] + "\0" + pdf["_split"].astype(str)
        run = (key != key.shift()).cumsum()
        offset = pdf["_bytes"].groupby(run).cumsum() - pdf["_bytes"]
        if key.iloc[0] == carry_key:
            offset[run == run.iloc[0]] += carry
        last = run == run.iloc[-1]
        carry_key, carry = key.iloc[-1], int(offset[last].iloc[-1] + pdf["_bytes"][last].iloc[-1])
        yield pdf.assign(_offset=offset.astype("int64"))


def _with_split_offsets(lines: DataFrame) -> DataFrame:
    sized = lines.withColumn("_bytes", (F.octet_length("line") + F.lit(1)).cast("bigint"))
    return sized.mapInPandas(_offsets_in_split, _OFFSET_SCHEMA)


def distinct_lines_stream(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint: str,
                          files_per_batch: int | None = None, available_now: bool = True) -> list[StreamingQuery]:
    """Forward each distinct line once, on its first arrival; keep its first occurrence and copies.

    Two queries share the source, both with Spark's own state store, so a
    batch costs in proportion to its own lines:

    * per content, the earliest occurrence (loaded_at, file, split, offset)
      and the number of copies, changed rows written after each batch to
      `<out_dir>/state/batch_id=<id>`; contents that no earlier batch held also
      go to `<out_dir>/forward/batch_id=<id>`;
    * the byte size of every input split, to `<out_dir>/splits/batch_id=<id>`,
      which turns (split, offset) into the line's position in its file.
    """
    lines = _with_split_offsets(arriving_lines(spark, landing_dir, files_per_batch))
    content = lines.where(~is_blank("line")).select(
        clean_line("line").alias("content"),
        F.struct("loaded_at", "file", "_split", "_offset", "_path").alias("first"),
        F.current_timestamp().alias("_batch"))  # one value per batch, kept when a batch is repeated
    state = content.groupBy("content").agg(F.min("first").alias("first"), F.count(F.lit(1)).alias("copies"),
                                           (F.min("_batch") == F.max("_batch")).alias("new"))
    splits = lines.groupBy("_path", "_split").agg(F.sum("_bytes").alias("_size"))

    def write_state(batch: DataFrame, batch_id: int) -> None:
        _overwrite_batch(batch, f"{out_dir}/state", batch_id)
        written = batch.sparkSession.read.schema(batch.schema).parquet(f"{out_dir}/state/batch_id={batch_id}")
        _overwrite_batch(written.where("new").select("content", "first"), f"{out_dir}/forward", batch_id)

    def write_splits(batch: DataFrame, batch_id: int) -> None:
        _overwrite_batch(batch, f"{out_dir}/splits", batch_id)

    return [_start(df.writeStream.outputMode("update").foreachBatch(write), f"{checkpoint}/{name}", available_now)
            for name, df, write in (("state", state, write_state), ("splits", splits, write_splits))]


def _split_starts(spark: SparkSession, out_dir: str) -> DataFrame:
    sizes = latest_per_key(read_batches(spark, f"{out_dir}/splits"), ["_path", "_split"], ["_size"])
    before = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select("_path", "_split", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_base"))


def _with_positions(spark: SparkSession, out_dir: str, rows: DataFrame) -> DataFrame:
    located = rows.select("*", F.col("first._path").alias("_path"), F.col("first._split").alias("_split"))
    joined = located.join(_split_starts(spark, out_dir), ["_path", "_split"])
    return joined.withColumn("pos", (F.col("_base") + F.col("first._offset")).cast("bigint"))


def distinct_lines_so_far(spark: SparkSession, out_dir: str) -> DataFrame:
    """line, file, pos, loaded_at of the first occurrence, copies."""
    state = latest_per_key(read_batches(spark, f"{out_dir}/state"), ["content"], ["first", "copies"])
    placed = _with_positions(spark, out_dir, state)
    return placed.select(F.col("content").alias("line"), F.col("first.file").alias("file"), "pos",
                         F.col("first.loaded_at").alias("loaded_at"), "copies")


def forwarded_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each content as forwarded on its first arrival: line, file, pos, loaded_at, batch_id."""
    placed = _with_positions(spark, out_dir, read_batches(spark, f"{out_dir}/forward"))
    return placed.select(F.col("content").alias("line"), F.col("first.file").alias("file"), "pos",
                         F.col("first.loaded_at").alias("loaded_at"), "batch_id")


# -- late lines per load day -----------------------------------------------------------

def late_lines_stream(spark: SparkSession, landing_dir: str, updates_path: str, checkpoint: str,
                      max_delay: int = 2, files_per_batch: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Per load day: all lines, lines with an integer sale date, and late lines."""
    lines = arriving_lines(spark, landing_dir, files_per_batch)
    date = parse_integer(field(split_fields("line"), schemas.SALE_DATE))
    day = load_day("loaded_at")
    days_late = (F.unix_date(day) + F.lit(UNIX_EPOCH_DAY_KEY)).cast("decimal(20,0)") - date
    marked = lines.select(day.alias("load_day"), date.isNotNull().alias("_dated"),
                          (days_late > F.lit(max_delay)).alias("_late"))
    counts = marked.groupBy("load_day").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("_dated").alias("dated"),
        F.count_if(F.coalesce("_late", F.lit(False))).alias("late"))
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: _overwrite_batch(batch, updates_path, batch_id))
    return _start(writer, checkpoint, available_now)


def late_lines_so_far(spark: SparkSession, updates_path: str) -> DataFrame:
    return latest_per_key(read_batches(spark, updates_path), ["load_day"], ["lines", "dated", "late"])


# -- per store and day, closed after a lateness allowance ----------------------------

def store_day_totals_stream(spark: SparkSession, landing_dir: str, out_path: str, checkpoint: str,
                            lateness_days: int = 7, files_per_batch: int | None = None,
                            available_now: bool = True, rejected_path: str | None = None) -> list[StreamingQuery]:
    """Net paid per store and sale day, each day closed after a lateness allowance.

    The sale date is the event time.  The watermark trails the latest sale
    date seen by `lateness_days`; a (store, day) total is appended to the
    file sink once the watermark passes the day, and lines for a day already
    behind the watermark are dropped.  State holds only the open days.

    A line dated after the day its file arrived would close days too early.  It is
    set aside with the unparsable lines, in `rejected_path` (default: beside the totals).
    """
    lines = arriving_lines(spark, landing_dir, files_per_batch)
    classified = classify_sales_lines(lines, STORE_NET_PAID, -(2 ** 63), 2 ** 63 - 1, ("file", "line", "loaded_at"))
    dated = with_fields(classified, {"_d": schemas.SALE_DATE}, [*classified.columns]).withColumn(
        "date_sk", parse_integer("_d"))
    arrival = F.unix_date(load_day("loaded_at")) + F.lit(UNIX_EPOCH_DAY_KEY)
    dated = dated.withColumn("reason", F.coalesce("reason", F.when(
        F.col("counted") & (F.col("date_sk") > arrival), F.lit("sale date after arrival")).when(
        F.col("counted") & (F.col("date_sk") < 0), F.lit("sale date before the calendar"))))
    rejects = (dated.where(F.col("reason").isNotNull()).select("file", "line", "reason")
               .writeStream.format("parquet").option("path", rejected_path or f"{out_path}_rejected"))
    dated = dated.where(F.col("counted") & F.col("reason").isNull()).withColumn("sale_day", F.timestamp_seconds(
        (F.col("date_sk") - F.lit(UNIX_EPOCH_DAY_KEY)) * F.lit(86400)))
    totals = (dated.withWatermark("sale_day", f"{lateness_days} days")
              .groupBy(F.col("key").alias("store_sk"), "sale_day", "date_sk")
              .agg(F.sum("value").alias("net_paid"), F.count(F.lit(1)).alias("lines")))
    out = totals.select("store_sk", "date_sk", F.col("net_paid").cast("double"), "lines")
    writer = out.writeStream.outputMode("append").format("parquet").option("path", out_path)
    return [_start(writer, checkpoint, available_now), _start(rejects, f"{checkpoint}_rejected", available_now)]
