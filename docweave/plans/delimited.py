"""Jobs over delimited export files held as lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.operators import dedupe
from docweave.sources import delimited as D
from docweave.sources.tables import read_table

SCAN_WIDTH = 5


def dedupe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The unique records of each delimited file."""
    return dedupe.dedupe_records(D.records(read_table(spark, data_dir, "delimited_lines")))


def dedupe_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct union and symmetric difference of the records of each file pair."""
    return dedupe.dedupe_between(D.records(read_table(spark, data_dir, "delimited_lines")))


def csv_scan_schema(spark: SparkSession, data_dir: str, width: int = SCAN_WIDTH) -> DataFrame:
    """Headerless files read with the all-string schema COL1..COL5."""
    lines = read_table(spark, data_dir, "delimited_lines").where(~F.col("has_header"))
    return D.fixed_columns(D.records(lines), width)


_RECORDS_SQL = r"""
SELECT file_name, line_no, list_transform(
  regexp_extract_all(regexp_replace(line, '\r$', ''),
    '(?:^|\' || delimiter || ')(\' || enclosure || '(?:[^\' || enclosure || ']|\' || enclosure || '\' || enclosure
      || ')*\' || enclosure || '|[^\' || delimiter || ']*)', 1),
  lambda f: nullif(CASE WHEN length(f) >= 2 AND starts_with(f, enclosure) AND ends_with(f, enclosure)
                       THEN replace(f[2:-2], enclosure || enclosure, enclosure) ELSE f END, '')) AS fields,
  has_header
FROM delimited_lines WHERE line <> '' AND NOT (has_header AND line_no = 1)
"""

DEDUPE_RECORDS_SQL = f"SELECT DISTINCT file_name, fields FROM ({_RECORDS_SQL})"

DEDUPE_BETWEEN_SQL = f"""
WITH s AS (
  SELECT regexp_extract(file_name, '^(.*)-[ab]\\.csv$', 1) AS pair,
         regexp_extract(file_name, '-([ab])\\.csv$', 1) AS side, fields
  FROM ({_RECORDS_SQL})),
g AS (SELECT pair, fields, count(DISTINCT side) AS sides FROM s WHERE side <> '' GROUP BY pair, fields)
SELECT pair, 'union' AS mode, fields FROM g
UNION ALL
SELECT pair, 'difference' AS mode, fields FROM g WHERE sides = 1
"""

CSV_SCAN_SCHEMA_SQL = f"""
SELECT file_name, fields[1] AS COL1, fields[2] AS COL2, fields[3] AS COL3, fields[4] AS COL4, fields[5] AS COL5
FROM ({_RECORDS_SQL}) WHERE NOT has_header
"""
