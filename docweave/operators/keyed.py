"""Keyed tables on Parquet: last-write-wins upserts, deletes by key, id assignment.

An upsert reads the newest version of a :class:`VersionedTable`, merges the
changes and writes the result as the next version.  "Last write" is decided
by explicit order columns (a write sequence or a message position), never by
arrival order.  The merge is one aggregation on the key whose ``max_by`` is
computed partially in every task, so a key written millions of times still
moves only one row per task across the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.plans.joins import small_side
from docweave.plans.ranking import global_rank
from docweave.plans.storage import VersionedTable


def last_write_wins(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order``."""
    others = [c for c in rows.columns if c not in key]
    latest = rows.groupBy(*key).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_row"))
    return latest.select(*key, *[F.col("_row")[c].alias(c) for c in others]).select(*rows.columns)


def upsert(table: VersionedTable, changes: DataFrame, key: Sequence[str], order: Sequence[str]) -> str:
    """Merge ``changes`` into the newest version and write the next version.

    Applying the same changes twice gives the same table.
    """
    current = table.read(schema=changes.schema)
    merged = last_write_wins(current.select(*changes.columns).unionByName(changes), key, order)
    return table.write(merged)


def document_rows(docs: DataFrame, name_col: str = "fileName", content_col: str = "fileContent") -> DataFrame:
    """Document-table rows: the UTF-8 byte size and a random id are added when absent."""
    out = docs
    if "size" not in docs.columns:
        out = out.withColumn("size", F.octet_length(F.coalesce(F.col(content_col), F.lit(""))).cast("bigint"))
    if "uuid" not in docs.columns:
        out = out.withColumn("uuid", F.expr("uuid()"))
    return out


def sentence_rows(sentences: DataFrame, words_col: str = "words") -> DataFrame:
    """Sentence-table rows: word-set size, code-point length and the word array."""
    return sentences.withColumns({
        "totalStems": F.coalesce(F.size(words_col), F.lit(0)).cast("int"),
        "sentenceLength": F.char_length("sentence").cast("int"),
        "wordArray": F.col(words_col),
    })


def delete_by_key(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``table`` whose ``key`` is not in ``keys``; a null key deletes nothing."""
    doomed = keys.select(F.col(key)).where(F.col(key).isNotNull()).distinct()
    return table.join(small_side(doomed), key, "left_anti")


def assign_ids(new_rows: DataFrame, start_after: int, order: Sequence, id_col: str) -> DataFrame:
    """Give new rows the ids ``start_after + 1, + 2, ...`` in ``order``.

    The numbering is a distributed rank (no single task holds all rows).
    """
    ranked = global_rank(new_rows, order, "_n")
    return ranked.withColumn(id_col, F.lit(start_after) + F.col("_n")).drop("_n")
