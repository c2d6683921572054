"""Stored tables: named Parquet tables in a folder, scans, views and appends."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name``; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def table_scan(spark: SparkSession, path: str, columns: Sequence[str], fmt: str = "parquet",
               options: dict | None = None) -> DataFrame:
    """Full scan of a stored table with a column projection.

    The projection is pushed into the reader, so only ``columns`` are read.
    """
    return spark.read.format(fmt).options(**(options or {})).load(path).select(*columns)


def register_view(spark: SparkSession, name: str, path: str, fmt: str = "parquet") -> None:
    """Register a stored table as a temporary view with ``CREATE ... USING``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW `{name}` USING {fmt} OPTIONS (path '{path}')")


def query_view(spark: SparkSession, sql: str, args: dict | None = None) -> DataFrame:
    """Run SQL with named parameters bound as values, never spliced as text."""
    return spark.sql(sql, args=args or {})


def append_to_table(df: DataFrame, table: str, fmt: str = "parquet", location: str | None = None) -> None:
    """Append rows to a named table; the first append creates it."""
    writer = df.write.mode("append").format(fmt)
    if location:
        writer = writer.option("path", location)
    writer.saveAsTable(table)


def append_to_folder(df: DataFrame, path: str) -> None:
    """Append rows to a folder of Parquet files."""
    df.write.mode("append").parquet(path)


def stored(df: DataFrame, path: str) -> DataFrame:
    """``df`` written to the new folder ``path`` and read back: a step of a job, kept compressed."""
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
