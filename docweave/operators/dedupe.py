"""Deduplication of delimited records, within a file and across file pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_records(recs: DataFrame) -> DataFrame:
    """The distinct records of each file: ``file_name, fields``.

    One aggregation on (file, record): repeated records collapse in each
    task before the shuffle, and a large file spreads over many tasks
    because the record itself is part of the key.
    """
    return recs.select("file_name", "fields").distinct()


def pair_of(file_name: str = "file_name") -> tuple:
    """(pair, side) of files named ``<pair>-a.csv`` / ``<pair>-b.csv``."""
    name = F.col(file_name)
    pair = F.regexp_extract(name, r"^(.*)-[ab]\.csv$", 1)
    side = F.regexp_extract(name, r"-([ab])\.csv$", 1)
    return pair, side


def dedupe_between(recs: DataFrame) -> DataFrame:
    """Per file pair: the distinct union and the symmetric difference of records.

    Returns ``pair, mode, fields`` with mode ``union`` or ``difference``.
    Both modes come from one aggregation on (pair, record): a record is in
    the difference when only one side of the pair holds it.
    """
    pair, side = pair_of()
    sided = recs.select(pair.alias("pair"), side.alias("side"), "fields").where(F.col("side") != "")
    grouped = sided.groupBy("pair", "fields").agg(F.countDistinct("side").alias("sides"))
    modes = F.when(F.col("sides") == 1, F.array(F.lit("union"), F.lit("difference"))).otherwise(F.array(F.lit("union")))
    return grouped.select("pair", F.explode(modes).alias("mode"), "fields")
