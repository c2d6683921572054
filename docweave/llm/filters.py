"""How quality filters interact: what each removes in every order in which they could run.

A document is known by the set of filters that it fails, its mask.  In lexicographic
order, all orders of the filters that begin alike are neighbours, so the
orders in which a mask falls at one step form few intervals of ranks.  Each
mask's count is added where its intervals begin and taken away where they
end; running sums over the ranks then give the totals of every order at once.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD = r"[^\x20\x09-\x0D]+"
REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def text_failures(text: Column) -> dict[str, Column]:
    """The filters on a text alone: too short, repetitive, in capitals, with signs of markup or code."""
    words = F.regexp_extract_all(text, F.lit(_WORD), F.lit(0))
    return {"A": F.size(words) < 200,
            "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 2 * F.char_length(text),
            "D": text.rlike("[#$%&*|]")}


def order_rank(first: Sequence[int], filters: int) -> int:
    """The rank of the first order of ``filters`` filters that begins with ``first``, by its Lehmer digits."""
    return sum(sum(f < own and f not in first[:i] for f in range(filters)) * factorial(filters - 1 - i)
               for i, own in enumerate(first))


@cache
def removal_intervals(filters: int) -> np.ndarray:
    """Columns ``mask, step, first, last``: the ranks of the orders in which a document that fails ``mask`` falls at ``step``."""
    def intervals() -> Iterator[tuple[int, int, int, int]]:
        for mask in range(1, 1 << filters):
            failed = [f for f in range(filters) if mask >> f & 1]
            passed = [f for f in range(filters) if not mask >> f & 1]
            for step in range(len(passed) + 1):
                for before in permutations(passed, step):
                    for own in failed:
                        first = order_rank((*before, own), filters)
                        yield mask, step, first, first + factorial(filters - 1 - step)

    return np.array(list(intervals())).T


def tally(masks: np.ndarray, counts: np.ndarray, filters: int) -> dict[str, np.ndarray]:
    """Totals of every order and step (two axes) from ``counts`` (documents, good and toxic ones) of each mask."""
    by_mask = np.zeros((3, 1 << filters), np.int64)
    np.add.at(by_mask, (slice(None), masks), counts)
    mask, step, first, last = removal_intervals(filters)
    change = np.zeros((3, filters, factorial(filters) + 1), np.int64)
    np.add.at(change, (slice(None), step, first), by_mask[:, mask])
    np.subtract.at(change, (slice(None), step, last), by_mask[:, mask])
    removed, good, toxic = change.cumsum(2)[:, :, :-1].transpose(0, 2, 1)
    own = np.array(list(permutations(range(filters))))
    fails = np.array([by_mask[0, [m for m in range(1 << filters) if m >> f & 1]].sum() for f in range(filters)])
    return {"own": own, "kept": by_mask[0].sum() - removed.cumsum(1), "removed": removed, "redundant": fails[own] - removed,
            "unique_fails": by_mask[0, 1 << own], "good_lost": good, "toxic_lost": toxic,
            "shapley": np.bincount(own.ravel(), removed.ravel(), filters).astype(np.int64)[own]}


def masked_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, n, good, toxic``: the documents of each source by the filters that they fail.

    Filter E fails every copy of a text but that of the smallest ``doc_id``.
    Copies share the other filters, so only counts per text and one first
    document per text are grouped, however many copies there are.
    """
    text = F.coalesce("text", F.lit(""))
    mask = sum((F.coalesce(fails, F.lit(False)).cast("int") * (1 << i) for i, fails in enumerate(text_failures(text).values())), F.lit(0))
    rows = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), mask.alias("mask"),
                       F.sha2(text, 256).alias("copy"))
    marks = labels.groupBy("doc_id").agg(F.max(F.coalesce(F.col("quality") == 1, F.lit(False)).cast("int")).alias("good"),
                                         F.max(F.coalesce(F.col("toxic") == 1, F.lit(False)).cast("int")).alias("toxic"))
    rows = rows.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"])
    kinds = ["part", "mask", "good", "toxic"]
    by_id = rows.groupBy("copy", "doc_id", *kinds).agg(F.count("*").alias("n"))
    by_id = by_id.groupBy("copy", "doc_id").agg(F.collect_list(F.struct(*kinds, "n")).alias("kinds"))
    firsts = by_id.groupBy("copy").agg(F.min_by("kinds", F.struct(F.col("doc_id").isNull(), "doc_id")).alias("kinds"))
    copies = by_id.select(F.inline("kinds")).select(*kinds, "n").withColumn("mask", F.col("mask") + 16)
    unique = firsts.select(F.inline("kinds")).select(*kinds, "n")
    moved = copies.union(unique).union(unique.select("part", F.col("mask") + 16, "good", "toxic", -F.col("n")))
    return moved.groupBy("part", "mask").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("good")).alias("good"),
                                             F.sum(F.col("n") * F.col("toxic")).alias("toxic"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What each of the five filters removes from each source, at each step of all 120 orders.

    ``docs`` has ``doc_id, text, source`` and ``labels`` has ``doc_id,
    quality, toxic``.  A null text is empty, a null source the part ''; a
    null id counts as the greatest.  Repeated rows all count, and of equal
    ids none is the copy of another.  An empty table gives no rows.  The
    columns are those of REPORT: what is left, what falls here, what fails
    here but fell before, what fails this filter alone, the good and toxic
    documents that fall here, and the filter's removals summed over all orders.
    """
    def report(part: pd.DataFrame) -> pd.DataFrame:
        found = tally(part["mask"].to_numpy(), part[["n", "good", "toxic"]].to_numpy().T, 5)
        own = found.pop("own")
        return pd.DataFrame({"part": part["part"].iloc[0], "filter_order": np.repeat(["".join("ABCDE"[f] for f in o) for o in own], 5),
                             "step": np.tile(np.arange(1, 6), len(own)), **{name: values.ravel() for name, values in found.items()}})

    return masked_counts(docs, labels).groupBy("part").applyInPandas(report, REPORT)
