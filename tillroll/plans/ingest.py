"""Loading raw delimited lines into typed tables, bad lines set aside.

The schema is declared (`tillroll.schemas`), never inferred.  A line is good
when it has at least as many fields as the table has columns and every
non-null field among them parses as its column's type; later fields are
ignored.  Blank lines are skipped.  Every other line is rejected with the
first column that failed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll import schemas
from tillroll.session import path_exists
from tillroll.sources import tables
from tillroll.sources.sinks import write_parquet
from tillroll.functions.text import is_blank, parse_date, parse_integer, parse_money, with_fields


def _parse(text: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return parse_integer(text, dtype)
    if isinstance(dtype, T.DecimalType):
        return parse_money(text, dtype)
    if isinstance(dtype, T.DateType):
        return parse_date(text)
    return text


def type_lines(lines: DataFrame, columns, keep: list[str]) -> DataFrame:
    """Typed columns of each non-blank line, the `keep` columns, and a reason.

    `reason` is null for a good line, else 'short line' or the name of the
    first column whose field did not parse.
    """
    indices = {f"_t{i}": i for i in range(len(columns))}
    texts = with_fields(lines.where(~is_blank("line")), indices, [*keep, "line"])
    # Each field is parsed once, in the projection below the row barrier.
    parsed = texts.select(*keep, "line", "_pieces", *indices,
                          *[_parse(F.col(f"_t{i}"), dtype).alias(name) for i, (name, dtype) in enumerate(columns)])
    reason = F.when(F.col("_pieces") < F.lit(len(columns)), F.lit("short line"))
    for index, (name, _) in enumerate(columns):
        reason = reason.when(F.col(f"_t{index}").isNotNull() & F.col(name).isNull(), F.lit(f"bad {name}"))
    row = F.struct(*[F.col(name) for name, _ in columns], *[F.col(c) for c in keep], F.col("line"),
                   reason.alias("reason"))
    return parsed.select(F.inline(F.array(row)))


def type_sales_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, rejected lines) of raw sales lines.

    Good rows carry the 23 sales columns plus file, pos and loaded_at;
    rejected lines carry file, pos, line and reason.
    """
    typed = type_lines(lines, schemas.STORE_SALES_COLUMNS, ["file", "pos", "loaded_at"])
    good = typed.where(F.col("reason").isNull()).select(
        *schemas.STORE_SALES_NAMES, "file", "pos", "loaded_at")
    rejected = typed.where(F.col("reason").isNotNull()).select("file", "pos", "line", "reason")
    return good, rejected


def type_store_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows, rejected lines) of raw store lines.

    Good rows carry the 29 store columns plus file and pos, rejected lines file, pos,
    line and reason.
    """
    typed = type_lines(lines, schemas.STORE_COLUMNS, ["file", "pos"])
    good = typed.where(F.col("reason").isNull()).select(*schemas.STORE_NAMES, "file", "pos")
    rejected = typed.where(F.col("reason").isNotNull()).select("file", "pos", "line", "reason")
    return good, rejected


def ingest_store_sales_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw sales lines as typed sales rows (good lines only)."""
    good, _ = type_sales_lines(tables.store_sales_text(spark, tables_dir))
    return good


def ingest_store_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw store lines as typed store rows (good lines only)."""
    good, _ = type_store_lines(tables.store_text(spark, tables_dir))
    return good


def append_sales_lines(spark: SparkSession, lines: DataFrame, table_path: str,
                       rejected_path: str) -> int:
    """Add the good rows of not-yet-loaded files to a typed sales table.

    Each load writes a new folder `load=<id>` under `table_path`, and one with its
    rejected lines under `rejected_path`.  The manifest beside the table
    (`<table>_files`) names the files and the folder of every finished load and is
    written last, in one file.  A load that stopped halfway leaves folders that
    `loaded_rows` never reads, and can simply be run again.  Returns the number of
    new files.
    """
    manifest = f"{table_path}_files"
    arrived = lines.select("file").distinct()
    if path_exists(spark, manifest):
        arrived = arrived.join(spark.read.parquet(manifest).select("file"), "file", "left_anti")
    new_files = arrived.checkpoint()
    count = new_files.count()
    if count == 0:
        return 0
    fresh = lines.join(new_files, "file", "left_semi")
    good, rejected = type_sales_lines(fresh)
    load = uuid.uuid4().hex
    write_parquet(good, f"{table_path}/load={load}")
    write_parquet(rejected, f"{rejected_path}/load={load}")
    write_parquet(new_files.withColumn("load", F.lit(load)).coalesce(1), manifest, mode="append")
    return count


def loaded_rows(spark: SparkSession, table_path: str, rejected_path: str | None = None) -> DataFrame:
    """The rows of all finished loads into `table_path`, or their rejected lines."""
    loads = spark.read.parquet(f"{table_path}_files").select("load").distinct().collect()
    return spark.read.parquet(*(f"{rejected_path or table_path}/load={r.load}" for r in loads))


def write_store_table(spark: SparkSession, lines: DataFrame, table_path: str, rejected_path: str) -> None:
    """Write typed store rows and the rejected store lines as two new tables."""
    good, rejected = type_store_lines(lines)
    write_parquet(good, table_path)
    write_parquet(rejected, rejected_path)
