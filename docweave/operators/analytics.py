"""Aggregations over sentence records: word counts, document statistics, charts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docweave.functions import text as T
from docweave.operators.keyed import last_write_wins
from docweave.plans.ranking import top_k


def word_count(lemma_rows: DataFrame, words_col: str = "words") -> DataFrame:
    """Per lemma, the number of sentence rows whose lemma set contains it.

    The sets are distinct, so exploding them counts each sentence once per
    lemma.  The aggregate is partial per task before the shuffle on ``word``,
    so even a lemma found in a third of all sentences moves one row per task.
    """
    words = lemma_rows.select(F.explode(words_col).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("count"))


def top_words(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words with the highest count, ties by word: ``rank, word, count``."""
    ranked = top_k(counts, [F.col("count").desc(), F.col("word").asc()], k)
    return ranked.select(F.col("rank").cast("int"), "word", F.col("count").cast("bigint"))


def document_stats(word_sets: DataFrame, keys: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Per document: distinct sentences and the sum of their word-set sizes."""
    return word_sets.groupBy(*keys).agg(
        F.count("*").alias("totalSentences"),
        F.sum(F.size("words")).cast("bigint").alias("totalWords"),
    )


def raw_word_count(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Count every space-separated token of every line, case kept."""
    line_rows = texts.where(F.col(text_col).isNotNull()).select(F.explode(T.lines(F.col(text_col))).alias("line"))
    words = line_rows.select(F.explode(T.split_on_space(F.col("line"))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("count"))


def chart_series(result: DataFrame, label_col: str, value_col: str, limit: int = 10) -> DataFrame:
    """Two aligned arrays for a chart: the top ``limit`` labels and their values.

    Exactly one row, ``sLabel`` and ``sData``; empty arrays for an empty input.
    Only ``limit`` rows per task are kept before the final merge.
    """
    best = result.orderBy(F.col(value_col).desc(), F.col(label_col).asc()).limit(limit)
    item = F.struct((-F.col(value_col).cast("bigint")).alias("neg"), F.col(label_col).alias("label"),
                    F.col(value_col).cast("bigint").alias("value"))
    packed = best.agg(F.array_sort(F.collect_list(item)).alias("items"))
    return packed.select(
        F.coalesce(F.transform("items", lambda x: x["label"]), F.array().cast("array<string>")).alias("sLabel"),
        F.coalesce(F.transform("items", lambda x: x["value"]), F.array().cast("array<bigint>")).alias("sData"),
    )


def global_totals(rows: DataFrame, value_col: str) -> DataFrame:
    """One row: the number of rows and the sum of ``value_col`` (0 when empty)."""
    return rows.agg(
        F.count("*").alias("rows"),
        F.coalesce(F.sum(value_col), F.lit(0)).cast("bigint").alias("total"),
    )


def latest_batch_values(rows: DataFrame, batch_col: str, label_col: str, value_col: str,
                        order_cols: Sequence[str]) -> DataFrame:
    """The rows of the newest batch, one per label (the last by ``order_cols``).

    The newest batch is one aggregate; its rows are then read with a filter
    on that batch, and repeated labels keep their last value.
    """
    newest = rows.agg(F.max(batch_col)).first()[0]
    if newest is None:
        return rows.select(batch_col, label_col, value_col).limit(0)
    latest = rows.where(F.col(batch_col) == F.lit(newest))
    order = F.struct(*order_cols)
    return latest.groupBy(batch_col, label_col).agg(F.max_by(value_col, order).alias(value_col))


def latest_rows(rows: DataFrame, batch_col: str, label_cols: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """The rows of the newest batch, one per label: the last by ``order_cols``."""
    newest = rows.agg(F.max(batch_col)).first()[0]
    if newest is None:
        return rows.limit(0)
    latest = rows.where(F.col(batch_col) == F.lit(newest))
    return last_write_wins(latest, [batch_col, *label_cols], list(order_cols))
