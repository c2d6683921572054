"""Row-level and keyed relational operators used by the pair and table jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docweave.plans.ranking import global_rank, top_k


def cube(df: DataFrame, key: str, value: str) -> DataFrame:
    """One-to-one projection: ``value`` to the third power as a 64-bit integer."""
    v = F.col(value).cast("bigint")
    return df.select(key, (v * v * v).alias("cube"))


def multiples_of(df: DataFrame, value: str, divisor: int, columns: Sequence[str]) -> DataFrame:
    """Rows whose ``value`` divides by ``divisor``; null values are dropped."""
    return df.where(F.col(value) % divisor == 0).select(*columns)


def multiples_flat_map(df: DataFrame, key: str, value: str, factors: int = 3) -> DataFrame:
    """One-to-many: each non-null ``value`` n becomes k * n for k = 1..factors."""
    ks = F.sequence(F.lit(1), F.lit(factors))
    return (df.where(F.col(value).isNotNull())
            .select(key, F.col(value).cast("bigint").alias("_v"), F.explode(ks).alias("k"))
            .select(key, F.col("k").cast("int"), (F.col("k") * F.col("_v")).alias("value")))


def inner_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Inner equi-join; Catalyst picks broadcast or shuffle join by size."""
    return left.join(right, left[left_key] == right[right_key], "inner")


def max_by_key(df: DataFrame, key: str, value: str, out: str = "max_value") -> DataFrame:
    """The largest ``value`` per non-null ``key`` (partial aggregation per task)."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(value).alias(out))


def group_by_key(df: DataFrame, key: str, value: str, out: str = "values") -> DataFrame:
    """All non-null values of each non-null key, sorted, repeats kept."""
    return (df.where(F.col(key).isNotNull())
            .groupBy(key).agg(F.array_sort(F.collect_list(value)).alias(out)))


def take_first(df: DataFrame, condition: Column, order: Sequence[Column], n: int, columns: Sequence[str]) -> DataFrame:
    """The first ``n`` rows passing ``condition`` in ``order``, with rank 1..n."""
    ranked = top_k(df.where(condition).select(*columns), order, n)
    return ranked.select(F.col("rank").cast("int"), *columns)


def sort_rows(df: DataFrame, order: Sequence[Column], columns: Sequence[str]) -> DataFrame:
    """Every row in ``order`` with its position 1..n (distributed, no single task)."""
    return global_rank(df.select(*columns), order).select("rank", *columns)
