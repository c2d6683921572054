"""Shards cut from a Hilbert curve over several metadata columns.

Rows that are close in all the columns are close on the curve, so a shard,
and each Parquet row group in it, spans a small range of every column and a
reader that filters on any of them skips most files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from docweave.llm.curve import add_starts, curve_index, number_rows

BITS = 4


def text_cuts(docs: DataFrame, column: str, parts: int, folder: str) -> list[str]:
    """The values at which ``parts`` equal shares of the rows end, in the order of a text column; nulls don't count.

    Whole values are compared, each once with the number of its rows, so
    neither a long common beginning nor a hot value matters.  A value that
    fills several shares is listed as often.  The counts are stored in ``folder``.
    """
    value = F.col(column).cast("string").alias("value")
    counts = docs.select(value).where("value is not null").groupBy("value").agg(F.count("*").alias("n"))
    number_rows(counts.repartitionByRange("value").sortWithinPartitions("value")).write.parquet(folder)
    stored = docs.sparkSession.read.parquet(folder)
    rows = stored.agg(F.sum("n")).first()[0] or 1
    earlier = Window.partitionBy("_part").orderBy("_before").rowsBetween(Window.unboundedPreceding, -1)
    placed = add_starts(stored.withColumn("_before", F.coalesce(F.sum("n").over(earlier), F.lit(0))), "start", F.col("n"))
    shares = placed.select("value", F.expr(f"start * {parts} div {rows}").alias("first_share"),
                           F.expr(f"least((start + n) * {parts} div {rows}, {parts - 1})").alias("last_share"))
    return sorted((r.value for r in shares.where("first_share < last_share").collect() for _ in range(r.first_share, r.last_share)),
                  key=lambda text: text.encode("utf-8"))


def quantised(docs: DataFrame, columns: Sequence[str], folder: str, bits: int = BITS) -> list[Column]:
    """Each column as ``0 .. 2**bits - 1`` by its quantiles over all rows; null comes first."""
    parts = 1 << bits
    numbers = [c for c in columns if isinstance(docs.schema[c].dataType, NumericType)]
    shares = [i / parts for i in range(1, parts)]
    edges = {}
    if numbers:
        found = docs.agg(*[F.percentile_approx(F.col(c).cast("double"), shares) for c in numbers]).first()
        edges = dict(zip(numbers, found))
    edges.update((c, text_cuts(docs, c, parts, f"{folder}/values{i}")) for i, c in enumerate(columns) if c not in edges)
    kept = {c: F.col(c).cast("double" if c in numbers else "string") for c in columns}
    return [sum((F.coalesce(kept[c] > edge, F.lit(False)).cast("int") for edge in edges[c] or []), F.lit(0)) for c in columns]


def shard_documents(docs: DataFrame, columns: Sequence[str], shards: int, folder: str) -> DataFrame:
    """Cut ``docs`` into ``shards`` runs of the curve whose row counts differ by one at most.

    The rows are sorted once and stored in ``folder``; then each gets
    ``shard`` and ``slot``, its place there from 0.  Ties on the curve are
    ordered by ``doc_id`` and a hash of the text, so many equal rows spread
    over several tasks.  Every row, with nulls or repeated, lies in exactly
    one shard; an empty table gives no rows.
    """
    order = ["_curve", "doc_id", "_hash"]
    keyed = docs.withColumns({"_curve": curve_index(quantised(docs, columns, folder), BITS), "_hash": F.xxhash64("text")})
    number_rows(keyed.repartitionByRange(*order).sortWithinPartitions(*order)).drop("_hash").write.parquet(f"{folder}/rows")
    stored = docs.sparkSession.read.parquet(f"{folder}/rows")
    rows = stored.count()
    ranked = add_starts(stored, "_rank")
    return (ranked.withColumn("shard", F.expr(f"cast((_rank * {shards}L) div {max(rows, 1)}L AS int)"))
            .withColumn("slot", F.expr(f"_rank - (shard * {rows}L + {shards - 1}L) div {shards}L"))
            .drop("_rank", "_curve"))


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write one folder per shard; the rows already lie in runs, so nothing is shuffled."""
    sharded.write.partitionBy("shard").parquet(folder)
