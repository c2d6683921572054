"""Words whose share of a growing text collection rises, day by day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docweave.plans.joins import small_side


def _surprise(count: Column, total: Column, share: Column) -> Column:
    """One term of the G statistic: ``count`` where ``total * share`` was expected; 0 for no count."""
    return F.when(count > 0, count * F.ln(count / (total * share))).otherwise(0.0)


def g_score(a: Column, a_all: Column, b: Column, b_all: Column) -> Column:
    """How clearly the shares ``a / a_all`` and ``b / b_all`` differ (log-likelihood ratio, doubled)."""
    share = (a + b) / (a_all + b_all)
    rest = (a_all + b_all - a - b) / (a_all + b_all)
    return 2 * (_surprise(a, a_all, share) + _surprise(a_all - a, a_all, rest)
                + _surprise(b, b_all, share) + _surprise(b_all - b, b_all, rest))


def trending_words(counts: DataFrame, k: int = 10, days: int = 7) -> DataFrame:
    """The ``k`` words of each day whose share rose most clearly against the ``days`` before.

    ``counts`` holds ``day, word, count`` in any number of rows per day and
    word: the sentences with that word, and under a null word all sentences.
    Days without sentences in the period before give no rows.  Returns
    ``day, rank, word, count, before, score``; scores that are equal to three
    decimals are ordered by word.
    """
    daily = counts.groupBy("day", "word").agg(F.sum("count").alias("count"))
    # One row per day and word, so a window holds no more rows than there are days.
    period = Window.partitionBy("word").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    both = daily.withColumn("before", F.coalesce(F.sum("count").over(period), F.lit(0)))
    totals = both.where("word is null and before > 0").select("day", F.col("count").alias("all"), F.col("before").alias("all_before"))
    words = both.where("word is not null").join(small_side(totals), "day")
    a, a_all, b, b_all = [F.col(c).cast("decimal(18,0)") for c in ("count", "all", "before", "all_before")]
    risen = words.where(a * b_all > b * a_all)
    score = g_score(*[F.col(c).cast("double") for c in ("count", "all", "before", "all_before")])
    best = Window.partitionBy("day").orderBy(F.round("score", 3).desc(), "word")
    ranked = risen.withColumn("score", score).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("day", F.col("rank").cast("bigint"), "word", "count", "before", "score")
