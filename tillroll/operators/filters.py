"""Row filters: required fields, inclusive date ranges, positive totals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def require_fields(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows in which every named column is non-null."""
    return df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))


def in_date_range(df: DataFrame, column: str, start: int, end: int) -> DataFrame:
    """Rows with start <= column <= end; start > end keeps none.

    The bounds are literals, so the range reaches the Parquet scan as pushed
    filters and skips row groups outside it.
    """
    return df.where(F.col(column).between(F.lit(start), F.lit(end)))


def having_positive(df: DataFrame, column: str) -> DataFrame:
    """Rows whose (aggregated) value is above zero."""
    return df.where(F.col(column) > F.lit(0))
