"""Writers for report results and rejected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tsv_line(df: DataFrame) -> DataFrame:
    """One text column: the row's values as text, joined by tabs.

    Nulls become empty fields so that later columns never shift.
    """
    cells = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns]
    return df.select(F.concat_ws("\t", *cells).alias("value"))


def write_tsv(df: DataFrame, path: str, ordered: bool = False) -> None:
    """Write rows as tab-separated text without a header.

    Fails when `path` exists.  With `ordered`, the rows go to one file in the
    DataFrame's order; use it only for bounded results such as a top k.
    """
    out = tsv_line(df)
    if ordered:
        out = out.coalesce(1)
    out.write.mode("errorifexists").text(path)


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists",
                  partition_by: list[str] | None = None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
