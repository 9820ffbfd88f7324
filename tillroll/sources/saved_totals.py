"""Saved per-key totals, read back from tab-separated text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_saved_totals(spark: SparkSession, path: str, key: str, total: str,
                      total_type: T.DataType = T.DecimalType(28, 2)) -> DataFrame:
    """Lines 'key<TAB>total' as typed columns; blank lines are ignored.

    Totals may be written in plain or exponent notation; they are read back as
    exact decimals so that equal totals still compare equal.
    """
    lines = spark.read.text(path)
    parts = F.split(F.col("value"), "\t", -1)
    text = F.trim(F.get(parts, 1))
    return (lines.where(F.trim("value") != "")
            .select(F.trim(F.get(parts, 0)).cast("bigint").alias(key),
                    F.coalesce(text.try_cast(total_type),
                               text.try_cast(T.DoubleType()).try_cast(total_type)).alias(total)))
