"""Connected components of a large link table, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.plans.session import ensure_checkpoint_dir


def _point_to_least(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours (only the larger ones if ``both_ways``) to the least of them and itself."""
    if both_ways:
        pairs = links.union(links.select("b", "a")).toDF("a", "b")
    else:
        pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = pairs.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = pairs.where("b > a" if both_ways else "b < a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not both_ways:
        moved = moved.union(least.select("a", "least"))
    return moved.where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every linked node of ``links`` (two columns of one type) but the roots, the least of each component.

    Alternates two steps, each a minimum per node and a join, until every
    node points at its root; the rounds grow with the logarithm of the
    longest chain.  Links of a node to itself and repeated links change
    nothing, nulls are ignored.  Each round is cut off by a checkpoint.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.toDF("a", "b").where("a <> b").distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        links = _point_to_least(_point_to_least(links, both_ways=True), both_ways=False).checkpoint()
