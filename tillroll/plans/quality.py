"""Data-quality checks on the sales and store tables and their raw lines.

Every check is a filter or a keyed aggregate; none gathers a file, a key or
a group of copies into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.constants import DEFAULT_END, DEFAULT_START
from tillroll.functions.dates import load_day_key
from tillroll.operators.numbering import number_within
from tillroll.functions.text import (clean_line, field, is_strict_float, is_strict_integer,
                                     parse_integer, split_fields, with_fields)
from tillroll.sources import tables
from tillroll.sources.sinks import write_parquet

# Arithmetic rules tying a sales line's amounts together: name, result
# column, and the expression it must equal.
LINE_RULES = (
    ("ext_sales", "ss_ext_sales_price", "ss_sales_price * ss_quantity"),
    ("ext_list", "ss_ext_list_price", "ss_list_price * ss_quantity"),
    ("net_paid", "ss_net_paid", "ss_ext_sales_price - ss_coupon_amt"),
    ("inc_tax", "ss_net_paid_inc_tax", "ss_net_paid + ss_ext_tax"),
    ("profit", "ss_net_profit", "ss_net_paid - ss_ext_wholesale_cost"),
)


def arithmetic_violations(sales: DataFrame) -> DataFrame:
    """One row per sales row and rule it breaks, with all its columns and the rule.

    A rule is checked only when all its columns are non-null; comparisons are
    exact in decimal.  The rules are evaluated in one pass and exploded, so
    the table is read once.
    """
    broken = [F.when(F.col(result) != F.expr(expected), F.lit(name)) for name, result, expected in LINE_RULES]
    flagged = sales.withColumn("_broken", F.array_compact(F.array(*broken)))
    return (flagged.where(F.size("_broken") > 0)
            .select(*sales.columns, F.explode("_broken").alias("rule")))


def line_arithmetic_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales rows whose amounts break an arithmetic rule, one row per rule."""
    return arithmetic_violations(tables.store_sales(spark, tables_dir)).select(
        "ss_ticket_number", "ss_item_sk", "rule")


def quarantine_violations(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write the violating rows, all columns and the rule, to a quarantine table."""
    write_parquet(arithmetic_violations(tables.store_sales(spark, tables_dir)), out_path)


def duplicate_store_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store keys in two or more rows, with how their floor spaces disagree."""
    rows = tables.store(spark, tables_dir).where(F.col("s_store_sk").isNotNull())
    per_key = rows.groupBy(F.col("s_store_sk").alias("store_sk")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("s_floor_space").alias("floor_spaces"),
        F.min("s_floor_space").alias("min_floor_space"),
        F.max("s_floor_space").alias("max_floor_space"),
        F.count_if(F.col("s_floor_space").isNull()).alias("null_floor_rows"))
    return per_key.where(F.col("rows") >= 2)


def deduplicate(sales: DataFrame) -> DataFrame:
    """Each distinct row once; nulls compare equal.

    Planned as a partial aggregate on all columns, so copies of a hot row
    collapse inside each task before the shuffle.
    """
    return sales.dropDuplicates()


def dedupe_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales table with lines loaded more than once kept once."""
    sales = tables.store_sales(spark, tables_dir)
    return deduplicate(sales).select(*schemas.STORE_SALES_NAMES)


def write_deduplicated_sales(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Write the deduplicated sales as a new table; running it on its own output changes nothing."""
    write_parquet(dedupe_store_sales(spark, tables_dir), out_path)


def null_counts(df: DataFrame) -> DataFrame:
    """column_name, nulls, rows for every column, from one aggregate pass."""
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    return counts.selectExpr(f"stack({len(df.columns)}, {pairs}) AS (column_name, nulls)", "_rows AS rows")


def column_null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of nulls in each sales column, beside the row count."""
    return null_counts(tables.store_sales(spark, tables_dir).select(*schemas.STORE_SALES_NAMES))


def refund_lines_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refund lines (negative quantity) counted and totalled per store."""
    sales = tables.store_sales(spark, tables_dir)
    refunds = sales.where((F.col("ss_quantity") < 0) & F.col("ss_store_sk").isNotNull())
    return refunds.groupBy(F.col("ss_store_sk").alias("store_sk")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("ss_quantity").cast("bigint").alias("quantity"),
        F.sum("ss_net_paid").cast("double").alias("net_paid"))


def sales_for_unknown_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales totalled per store key that no store row has.

    Sales are summed per key first, so the anti-join sees one row per key
    instead of every line.
    """
    sales = tables.store_sales(spark, tables_dir).where(F.col("ss_store_sk").isNotNull())
    per_key = sales.groupBy(F.col("ss_store_sk").alias("store_sk")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("ss_net_paid").alias("net_paid"))
    known = tables.store(spark, tables_dir).select(F.col("s_store_sk").alias("store_sk")).where(
        F.col("store_sk").isNotNull()).distinct()
    unknown = per_key.join(known, "store_sk", "left_anti")
    return unknown.select("store_sk", "lines", F.col("net_paid").cast("double"))


def stores_without_sales(spark: SparkSession, tables_dir: str, start: int = DEFAULT_START,
                         end: int = DEFAULT_END) -> DataFrame:
    """Store keys of the store table that sold nothing in the date range."""
    sold = (tables.store_sales(spark, tables_dir)
            .where(F.col("ss_sold_date_sk").between(F.lit(start), F.lit(end))
                   & F.col("ss_store_sk").isNotNull() & F.col("ss_net_paid").isNotNull())
            .select(F.col("ss_store_sk").alias("store_sk")).distinct())
    keys = (tables.store(spark, tables_dir).where(F.col("s_store_sk").isNotNull())
            .groupBy(F.col("s_store_sk").alias("store_sk"))
            .agg(F.max("s_floor_space").alias("floor_space")))
    return keys.join(sold, "store_sk", "left_anti")


def late_lines(lines: DataFrame, max_delay: int) -> DataFrame:
    """Lines with an integer sale date loaded more than `max_delay` days after it.

    Any 64-bit date counts; `days_late` is null where the difference does not fit an int.
    """
    texts = with_fields(lines, {"_d": schemas.SALE_DATE}, ["file", "pos", "loaded_at"])
    dated = texts.select("file", "pos", "loaded_at", parse_integer("_d").alias("date_sk"))
    late = dated.where(F.col("date_sk").isNotNull()).withColumn(
        "days_late", load_day_key("loaded_at").cast("decimal(20,0)") - F.col("date_sk"))
    return late.where(F.col("days_late") > F.lit(max_delay)).select(
        "file", "pos", "date_sk", "loaded_at", F.col("days_late").try_cast("int").alias("days_late"))


def late_arriving_lines(spark: SparkSession, tables_dir: str, max_delay: int = 2) -> DataFrame:
    """Raw sales lines that arrived more than `max_delay` days after their sale date."""
    return late_lines(tables.store_sales_text(spark, tables_dir), max_delay)


def resent(lines: DataFrame) -> DataFrame:
    """Files whose content repeats an earlier file: file, same_as, lines.

    A file's content is its lines in position order without trailing carriage
    returns, so a resend with other line endings still counts.  Files that
    hold the same lines in any order are found first, by partial sums of their
    lines' hashes.  Only their lines are numbered (`number_within`, no file
    gathered into one task) and fingerprinted by commutative sums of 64-bit
    hashes of (line number, content).  Files sharing a
    fingerprint are then compared line by line with the earliest of them
    (loaded_at, then name), which makes the answer exact.
    """
    text = lines.select("file", "pos", "loaded_at", clean_line("line").alias("content"))
    contents = text.groupBy("file").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum(F.octet_length("content")).alias("_bytes"),
        F.sum(F.xxhash64("content").cast("decimal(38,0)")).alias("_sum"))
    alike = F.count(F.lit(1)).over(Window.partitionBy("_lines", "_bytes", "_sum"))
    text = text.join(contents.withColumn("_alike", alike).where("_alike > 1").select("file"), "file", "left_semi")
    hashed = text.select("file", "pos", "loaded_at", F.xxhash64("content").alias("_h1"),
                         F.hash("content").alias("_h2"), F.octet_length("content").alias("_len"))
    numbered = number_within(hashed, "file", "pos")
    prints = numbered.groupBy("file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("loaded_at").alias("loaded_at"),
        F.sum(F.xxhash64("line_no", "_h1").cast("decimal(38,0)")).alias("_f1"),
        F.sum(F.hash("_h2", "line_no").cast("decimal(38,0)")).alias("_f2"),
        F.sum("_len").alias("_bytes"))
    group = Window.partitionBy("lines", "_f1", "_f2", "_bytes")
    first = F.min(F.struct("loaded_at", "file")).over(group)
    candidates = (prints.withColumn("same_as", first.getField("file"))
                  .where(F.col("same_as") != F.col("file"))
                  .select("file", "same_as", "lines"))
    # Exact check: line n of a candidate equals line n of the file it repeats.
    involved = (candidates.select("file").union(candidates.select(F.col("same_as").alias("file")))
                .distinct())
    positions = numbered.select("file", "pos", "line_no").join(involved, "file", "left_semi")
    contents = text.join(involved, "file", "left_semi").join(positions, ["file", "pos"])
    mine = contents.select("file", "line_no", "content")
    theirs = contents.select(F.col("file").alias("same_as"), "line_no", F.col("content").alias("_their"))
    matched = (candidates.join(mine, "file").join(theirs, ["same_as", "line_no"], "left")
               .groupBy("file", "same_as", "lines")
               .agg(F.count_if(F.col("content").eqNullSafe(F.col("_their"))).alias("_equal")))
    return matched.where(F.col("_equal") == F.col("lines")).select("file", "same_as", "lines")


def resent_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales files delivered twice under different names."""
    return resent(tables.store_sales_text(spark, tables_dir))


def spelling_variants(lines: DataFrame) -> DataFrame:
    """Store and item keys written in two or more different texts."""
    parts = split_fields("line")
    keyed = lines.select(F.inline(F.array(
        F.struct(F.lit("item").alias("field"), field(parts, schemas.ITEM).alias("text")),
        F.struct(F.lit("store").alias("field"), field(parts, schemas.STORE).alias("text")))))
    keyed = keyed.withColumn("key", parse_integer("text")).where(F.col("key").isNotNull())
    per_key = keyed.groupBy("field", "key").agg(
        F.count_distinct("text").alias("spellings"), F.count(F.lit(1)).alias("lines"))
    return per_key.where(F.col("spellings") >= 2)


def key_spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys spelled several ways in the raw sales lines, such as with leading zeros."""
    return spelling_variants(tables.store_sales_text(spark, tables_dir))


def malformed_lines(lines: DataFrame, fields: int) -> DataFrame:
    """Lines without exactly `fields` pieces (or one more that is empty)."""
    parts = split_fields("line")
    pieces = F.size(parts)
    well_formed = (pieces == F.lit(fields)) | ((pieces == F.lit(fields + 1)) & (F.element_at(parts, -1) == ""))
    return lines.where(~well_formed).select("pos", pieces.cast("int").alias("pieces"), "line")


def malformed_store_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw store lines whose field count is wrong: shifted names, blank or cut lines."""
    return malformed_lines(tables.store_text(spark, tables_dir), len(schemas.STORE_NAMES))


def fatal_sales_lines(sales_lines: DataFrame, store_lines: DataFrame, start: int, end: int) -> DataFrame:
    """Lines that would stop each fixed report with a parse error in strict parsing.

    Strict parsing accepts only an optional sign and digits for dates, floor
    space (64-bit) and quantity (32-bit), and a plain decimal literal for
    money.  Keys are never parsed.
    """
    indices = {"_d": schemas.SALE_DATE, "_i": schemas.ITEM, "_s": schemas.STORE, "_q": schemas.QUANTITY,
               "_m": schemas.NET_PAID, "_x": schemas.NET_PAID_INC_TAX}
    texts = with_fields(sales_lines, indices, ["file", "pos"])

    def quantity_ok(text):
        return is_strict_integer(text, T.IntegerType())

    def sales_case(report: str, measure: str, measure_ok, key: str | None):
        date_text, value = F.col("_d"), F.col(measure)
        present = date_text.isNotNull() & value.isNotNull()
        if key is not None:
            present = present & F.col(key).isNotNull()
        in_range = date_text.try_cast("bigint").between(F.lit(start), F.lit(end))
        fatal = present & (~is_strict_integer(date_text) | (in_range & ~measure_ok(value)))
        return F.when(fatal, F.lit(report))

    # One pass over the lines: each line lists the reports it would stop.
    reports = F.array_compact(F.array(sales_case("stores", "_m", is_strict_float, "_s"),
                                      sales_case("floor_space", "_m", is_strict_float, "_s"),
                                      sales_case("items", "_q", quantity_ok, "_i"),
                                      sales_case("days", "_x", is_strict_float, None)))
    sales_fatal = texts.select(F.explode(reports).alias("report"), "file", "pos")
    stores = with_fields(store_lines, {"_k": schemas.STORE_KEY, "_f": schemas.FLOOR_SPACE}, ["file", "pos"])
    store_fatal = F.col("_k").isNotNull() & F.col("_f").isNotNull() & ~is_strict_integer("_f")
    return sales_fatal.unionByName(stores.where(store_fatal).select(F.lit("floor_space").alias("report"), "file", "pos"))


def find_fatal_sales_lines(spark: SparkSession, tables_dir: str, start: int = DEFAULT_START,
                           end: int = DEFAULT_END) -> DataFrame:
    """Raw sales and store lines that would stop a fixed report, per report."""
    return fatal_sales_lines(tables.store_sales_text(spark, tables_dir),
                             tables.store_text(spark, tables_dir), start, end)


def rejected_lines(sales_lines: DataFrame, store_lines: DataFrame, start: int, end: int) -> DataFrame:
    """Per fixed report and reason: how many raw lines it sets aside, and the first one."""
    from tillroll.plans.line_reports import (DAY_NET_PAID_INC_TAX, ITEM_QUANTITY, STORE_NET_PAID,
                                             classify_sales_lines, classify_store_lines)

    def reasons(report: str, classified: DataFrame) -> DataFrame:
        return (classified.where(F.col("reason").isNotNull())
                .select(F.lit(report).alias("report"), "reason", "file", "pos"))

    parts = [reasons("stores", classify_sales_lines(sales_lines, STORE_NET_PAID, start, end)),
             reasons("items", classify_sales_lines(sales_lines, ITEM_QUANTITY, start, end)),
             reasons("days", classify_sales_lines(sales_lines, DAY_NET_PAID_INC_TAX, start, end)),
             reasons("floor_space", classify_sales_lines(sales_lines, STORE_NET_PAID, start, end)),
             reasons("floor_space", classify_store_lines(store_lines))]
    rejected = parts[0]
    for part in parts[1:]:
        rejected = rejected.unionByName(part)
    per_reason = rejected.groupBy("report", "reason").agg(
        F.count(F.lit(1)).alias("lines"), F.min(F.struct("file", "pos")).alias("_first"))
    return per_reason.select("report", "reason", "lines", "_first.file", "_first.pos")


def rejected_lines_by_reason(spark: SparkSession, tables_dir: str, start: int = DEFAULT_START,
                             end: int = DEFAULT_END) -> DataFrame:
    """How many raw lines each fixed report sets aside, per reason, with the first such line."""
    return rejected_lines(tables.store_sales_text(spark, tables_dir), tables.store_text(spark, tables_dir),
                          start, end)
