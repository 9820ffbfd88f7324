"""Typed tables stored as Parquet, one folder or file per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table `name` under `tables_dir`; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(tables_dir, name))


def store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "store_sales")


def store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "store")


def store_sales_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sales lines as delivered: file, pos, loaded_at, line."""
    return read_table(spark, tables_dir, "store_sales_text")


def store_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw store lines as delivered: file, pos, line."""
    return read_table(spark, tables_dir, "store_text")
