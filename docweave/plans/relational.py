"""Jobs over the order, customer and part tables: projections, pairs, joins, sorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docweave.operators import relational as R
from docweave.sources.tables import read_table


def map_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cube of every part size."""
    return R.cube(read_table(spark, data_dir, "part"), "p_partkey", "p_size")


def filter_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts whose size is a multiple of three."""
    return R.multiples_of(read_table(spark, data_dir, "part"), "p_size", 3, ["p_partkey", "p_size"])


def flat_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each part size n as n, 2n and 3n."""
    return R.multiples_flat_map(read_table(spark, data_dir, "part"), "p_partkey", "p_size", 3)


def inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders joined to their customers."""
    orders = read_table(spark, data_dir, "orders").select("o_orderkey", "o_custkey")
    customers = read_table(spark, data_dir, "customer").select("c_custkey", "c_name")
    return R.inner_join(orders, customers, "o_custkey", "c_custkey").select("o_orderkey", "o_custkey", "c_name")


def max_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest order total per customer."""
    return R.max_by_key(read_table(spark, data_dir, "orders"), "o_custkey", "o_totalprice")


def group_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """All order keys per customer, sorted, repeats kept."""
    return R.group_by_key(read_table(spark, data_dir, "orders"), "o_custkey", "o_orderkey")


def take_first(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The five smallest odd order keys with their customers."""
    orders = read_table(spark, data_dir, "orders")
    return R.take_first(orders, F.col("o_orderkey") % 2 != 0, [F.col("o_orderkey").asc()], n,
                        ["o_orderkey", "o_custkey"])


def sort_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parts by retail price, highest first, ties by part key; nulls last."""
    parts = read_table(spark, data_dir, "part")
    order = [F.col("p_retailprice").desc_nulls_last(), F.col("p_partkey").asc_nulls_last()]
    return R.sort_rows(parts, order, ["p_partkey", "p_name", "p_retailprice"])


MAP_PROJECT_SQL = "SELECT p_partkey, CAST(p_size AS BIGINT) * p_size * p_size AS cube FROM part"

FILTER_PREDICATE_SQL = "SELECT p_partkey, p_size FROM part WHERE p_size % 3 = 0"

FLAT_MAP_SQL = """
SELECT p_partkey, CAST(k AS INTEGER) AS k, CAST(k * p_size AS BIGINT) AS value
FROM part, (SELECT unnest([1, 2, 3]) AS k) WHERE p_size IS NOT NULL
"""

INNER_JOIN_SQL = """
SELECT o_orderkey, o_custkey, c_name FROM orders JOIN customer ON o_custkey = c_custkey
"""

MAX_BY_KEY_SQL = """
SELECT o_custkey, max(o_totalprice) AS max_value FROM orders WHERE o_custkey IS NOT NULL GROUP BY o_custkey
"""

GROUP_BY_KEY_SQL = """
SELECT o_custkey, list_sort(list(o_orderkey) FILTER (WHERE o_orderkey IS NOT NULL)) AS "values"
FROM orders WHERE o_custkey IS NOT NULL GROUP BY o_custkey
"""

TAKE_FIRST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY o_orderkey) AS INTEGER) AS rank, o_orderkey, o_custkey
FROM orders WHERE o_orderkey % 2 <> 0 ORDER BY o_orderkey LIMIT 5
"""

SORT_ROWS_SQL = """
SELECT row_number() OVER (ORDER BY p_retailprice DESC NULLS LAST, p_partkey ASC NULLS LAST) AS rank,
       p_partkey, p_name, p_retailprice
FROM part
"""
