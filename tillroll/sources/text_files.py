"""Raw delimited text files read as lines with their file and byte position.

Lines end at '\n' only, so a carriage return stays on the line for the
parsers to remove.  The byte position of a line is not something Spark's text
source reports, so it is rebuilt from line lengths:

* within one input split, a line starts where the previous line of the same
  split ended (one extra byte for the '\n');
* a split's first line starts where the previous split's last line ended,
  because every split reads through the line that crosses its end.

Both are sums over bounded groups: the lines of one split (at most
spark.sql.files.maxPartitionBytes of text) and the splits of one file (one
small row each).  No file is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_text_lines(spark: SparkSession, path: str | list[str], with_positions: bool = True) -> DataFrame:
    """Every line of every file under `path`: file, pos, loaded_at, line.

    `file` is the file name, `pos` the byte offset of the line in its file and
    `loaded_at` the file's modification time, when it arrived.  Positions cost
    one shuffle of the lines; without them `pos` is null and the lines stay in
    the scan's own partitions.
    """
    raw = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    if not with_positions:
        return scan_columns(raw).select("file", F.lit(None).cast("bigint").alias("pos"), "loaded_at", "line")
    return with_line_positions(raw)


def scan_columns(raw: DataFrame) -> DataFrame:
    """The text source's rows with the file metadata the positions need.

    Works on batch and streaming text sources alike.
    """
    return raw.select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.col("_metadata.file_modification_time").alias("loaded_at"),
        F.col("value").alias("line"),
    )


def with_line_positions(raw: DataFrame) -> DataFrame:
    """Lines of a batch text-source DataFrame with their byte positions.

    `raw` comes straight from the text source so that its `_metadata` column
    and scan order are available.
    """
    return positions(scan_columns(raw))


def positions(scanned: DataFrame) -> DataFrame:
    """file, pos, loaded_at, line from `scan_columns` output, in a batch plan.

    The input must still be in scan order (no shuffle since the scan).
    """
    lines = (scanned.withColumn("_seq", F.monotonically_increasing_id())
             .withColumn("_bytes", F.octet_length("line") + F.lit(1)))
    in_split = Window.partitionBy("_path", "_split").orderBy("_seq").rowsBetween(
        Window.unboundedPreceding, -1)
    lines = lines.withColumn("_offset", F.coalesce(F.sum("_bytes").over(in_split), F.lit(0)))

    split_sizes = lines.groupBy("_path", "_split").agg(F.sum("_bytes").alias("_size"))
    before = Window.partitionBy("_path").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    split_starts = split_sizes.select(
        "_path", "_split", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_base"))

    return (lines.join(split_starts, ["_path", "_split"])
            .select("file", (F.col("_base") + F.col("_offset")).cast("bigint").alias("pos"),
                    "loaded_at", "line"))
