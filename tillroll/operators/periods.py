"""The five fixed sales periods as a column, and output split by period."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.functions.dates import period_label, period_of


def with_period(df: DataFrame, date_key: str, alias: str = "period", label: str | None = None) -> DataFrame:
    """Add the sales period (0 to 4) of a date-key column, and optionally its label."""
    out = df.withColumn(alias, period_of(date_key))
    return out.withColumn(label, period_label(alias)) if label else out


def write_by_period(df: DataFrame, path: str, column: str = "period") -> None:
    """Write one folder per period (`period=0` ... `period=4`); fails when `path` exists.

    A later read filtered on the period lists and reads only that folder.
    """
    df.write.mode("errorifexists").partitionBy(column).parquet(path)
